-- The 10 most common last_name values for each gender.
WITH p AS (SELECT DISTINCT record_id, gender, last_name FROM person_records WHERE gender IN ('E', 'K') AND last_name IS NOT NULL),
n AS (SELECT gender, last_name, count(*)::BIGINT AS n FROM p GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY gender ORDER BY n DESC, last_name)::INTEGER AS rank FROM n)
SELECT gender, last_name, n, rank FROM r WHERE rank <= 10
