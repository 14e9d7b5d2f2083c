-- The ten most common family names.
WITH n AS (SELECT last_name, count(*)::BIGINT AS n FROM (SELECT DISTINCT record_id, last_name FROM person_records)
           WHERE last_name IS NOT NULL GROUP BY 1)
SELECT last_name, n, row_number() OVER (ORDER BY n DESC, last_name)::INTEGER AS rank
FROM n ORDER BY n DESC, last_name LIMIT 10
