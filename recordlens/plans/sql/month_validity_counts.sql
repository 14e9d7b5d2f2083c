-- Records per month status.
WITH t AS (SELECT string_split(birth_date, '/')[2] AS tok FROM (SELECT DISTINCT record_id, birth_date FROM person_records))
SELECT CASE WHEN tok IS NULL OR tok = '' THEN 'missing'
            WHEN regexp_full_match(tok, '[0-9]{1,9}') AND CAST(tok AS INTEGER) BETWEEN 1 AND 12 THEN 'valid'
            WHEN regexp_full_match(tok, '[0-9]{1,9}') THEN 'out_of_range'
            ELSE 'malformed' END AS status,
       count(*)::BIGINT AS n
FROM t GROUP BY 1
