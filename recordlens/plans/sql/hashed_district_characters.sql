-- Code points of the residence district hashed into 50 md5 buckets per split row.
WITH p AS (SELECT DISTINCT record_id, split, addr_district FROM split_people),
t AS (SELECT record_id, split, unnest(string_split(addr_district, '')) AS tok FROM p WHERE addr_district <> '')
SELECT record_id, split, (('0x' || substr(md5(tok), 1, 8))::BIGINT % 50)::INTEGER AS bucket, count(*)::DOUBLE AS count FROM t GROUP BY 1, 2, 3
