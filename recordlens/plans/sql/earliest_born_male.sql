-- The male record with the smallest imputed birth-date key.
WITH p AS (SELECT DISTINCT record_id, first_name, last_name, gender, birth_date FROM person_records WHERE gender = 'E'),
d AS (SELECT *, 
  CASE WHEN regexp_full_match(string_split(birth_date, '/')[1], '[0-9]{1,9}') THEN CAST(string_split(birth_date, '/')[1] AS INTEGER) END AS day,
  CASE WHEN regexp_full_match(string_split(birth_date, '/')[2], '[0-9]{1,9}') THEN CAST(string_split(birth_date, '/')[2] AS INTEGER) END AS month,
  CASE WHEN regexp_full_match(string_split(birth_date, '/')[3], '[0-9]{1,9}') THEN CAST(string_split(birth_date, '/')[3] AS INTEGER) END AS year FROM p)
SELECT record_id, first_name, last_name, gender, birth_date,
       ((coalesce(year, 2018)::BIGINT - 1800) * 1000 + coalesce(month, 12)::BIGINT * 50 + coalesce(day, 31))::BIGINT AS date_key
FROM d ORDER BY date_key, record_id LIMIT 1
