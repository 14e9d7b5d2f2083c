-- Records and distinct given names (NULL counted once) per registry split.
WITH p AS (SELECT DISTINCT record_id, first_name FROM person_records),
b AS (SELECT first_name, (('0x' || substr(md5('42:' || CAST(record_id AS VARCHAR)), 1, 8))::BIGINT % 10000) AS b FROM p),
s AS (SELECT CASE WHEN b < 7000 THEN 'train' WHEN b < 8000 THEN 'validation' ELSE 'test' END AS split, first_name FROM b)
SELECT split, count(*)::BIGINT AS n_records,
       (count(DISTINCT first_name) + max(CASE WHEN first_name IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_first_names
FROM s GROUP BY 1
