-- Deterministic 70/10/20 assignment of registry records.
WITH b AS (SELECT record_id, (('0x' || substr(md5('42:' || CAST(record_id AS VARCHAR)), 1, 8))::BIGINT % 10000)::INTEGER AS b
           FROM (SELECT DISTINCT record_id FROM person_records))
SELECT record_id, b AS bucket, CASE WHEN b < 7000 THEN 'train' WHEN b < 8000 THEN 'validation' ELSE 'test' END AS split FROM b
