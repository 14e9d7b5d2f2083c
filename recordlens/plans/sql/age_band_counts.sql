-- Records per age band.
WITH d AS (SELECT record_id, 
  CASE WHEN regexp_full_match(string_split(birth_date, '/')[1], '[0-9]{1,9}') THEN CAST(string_split(birth_date, '/')[1] AS INTEGER) END AS day,
  CASE WHEN regexp_full_match(string_split(birth_date, '/')[2], '[0-9]{1,9}') THEN CAST(string_split(birth_date, '/')[2] AS INTEGER) END AS month,
  CASE WHEN regexp_full_match(string_split(birth_date, '/')[3], '[0-9]{1,9}') THEN CAST(string_split(birth_date, '/')[3] AS INTEGER) END AS year FROM (SELECT DISTINCT record_id, birth_date FROM person_records)),
a AS (SELECT record_id, (2018 - year)::INTEGER AS age FROM d)
SELECT CASE WHEN age IS NULL OR age < 0 THEN 'censored'
       WHEN age BETWEEN 0 AND 18 THEN '0-18'
       WHEN age BETWEEN 19 AND 28 THEN '19-28'
       WHEN age BETWEEN 29 AND 38 THEN '29-38'
       WHEN age BETWEEN 49 AND 55 THEN '49-55'
       WHEN age >= 60 THEN '60-'
       ELSE 'others' END AS band, count(*)::BIGINT AS n FROM a GROUP BY 1
