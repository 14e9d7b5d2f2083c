-- The 5 most common first_name values for each gender.
WITH p AS (SELECT DISTINCT record_id, gender, first_name FROM person_records WHERE gender IN ('E', 'K') AND first_name IS NOT NULL),
n AS (SELECT gender, first_name, count(*)::BIGINT AS n FROM p GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY gender ORDER BY n DESC, first_name)::INTEGER AS rank FROM n)
SELECT gender, first_name, n, rank FROM r WHERE rank <= 5
