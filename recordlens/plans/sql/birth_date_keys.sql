-- Orderable birth-date key with missing parts imputed late.
WITH d AS (SELECT record_id, 
  CASE WHEN regexp_full_match(string_split(birth_date, '/')[1], '[0-9]{1,9}') THEN CAST(string_split(birth_date, '/')[1] AS INTEGER) END AS day,
  CASE WHEN regexp_full_match(string_split(birth_date, '/')[2], '[0-9]{1,9}') THEN CAST(string_split(birth_date, '/')[2] AS INTEGER) END AS month,
  CASE WHEN regexp_full_match(string_split(birth_date, '/')[3], '[0-9]{1,9}') THEN CAST(string_split(birth_date, '/')[3] AS INTEGER) END AS year FROM (SELECT DISTINCT record_id, birth_date FROM person_records))
SELECT record_id,
       ((coalesce(year, 2018)::BIGINT - 1800) * 1000 + coalesce(month, 12)::BIGINT * 50 + coalesce(day, 31))::BIGINT AS date_key
FROM d
