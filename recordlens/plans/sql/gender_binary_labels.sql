-- 1.0 for gender 'E', else 0.0.
SELECT record_id, CASE WHEN gender = 'E' THEN 1.0 ELSE 0.0 END::DOUBLE AS label
FROM (SELECT DISTINCT record_id, gender FROM person_records)
