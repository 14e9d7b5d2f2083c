-- National ids held by two or more records.
WITH p AS (SELECT DISTINCT record_id, id_number FROM person_records WHERE id_number IS NOT NULL)
SELECT id_number, count(*)::BIGINT AS n_records, list(record_id ORDER BY record_id) AS record_ids
FROM p GROUP BY 1 HAVING count(*) >= 2
