-- Whole given and family names hashed into 50 md5 buckets per split row.
WITH p AS (SELECT DISTINCT record_id, split, first_name, last_name FROM split_people),
t AS (SELECT record_id, split, first_name AS tok FROM p UNION ALL SELECT record_id, split, last_name FROM p)
SELECT record_id, split, (('0x' || substr(md5(tok), 1, 8))::BIGINT % 50)::INTEGER AS bucket, count(*)::DOUBLE AS count FROM t WHERE tok IS NOT NULL GROUP BY 1, 2, 3
