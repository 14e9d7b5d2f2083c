-- Sum, count and mean of known non-negative ages per residence city.
WITH p AS (SELECT DISTINCT record_id, addr_city, birth_date FROM person_records WHERE addr_city IS NOT NULL),
d AS (SELECT addr_city, 
  CASE WHEN regexp_full_match(string_split(birth_date, '/')[1], '[0-9]{1,9}') THEN CAST(string_split(birth_date, '/')[1] AS INTEGER) END AS day,
  CASE WHEN regexp_full_match(string_split(birth_date, '/')[2], '[0-9]{1,9}') THEN CAST(string_split(birth_date, '/')[2] AS INTEGER) END AS month,
  CASE WHEN regexp_full_match(string_split(birth_date, '/')[3], '[0-9]{1,9}') THEN CAST(string_split(birth_date, '/')[3] AS INTEGER) END AS year FROM p),
a AS (SELECT addr_city, (2018 - year)::INTEGER AS age FROM d WHERE 2018 - year >= 0),
m AS (SELECT addr_city, sum(age)::BIGINT AS age_sum, count(*)::BIGINT AS n, (sum(age) / count(*))::DOUBLE AS mean_age
      FROM a GROUP BY 1)
SELECT addr_city, age_sum, n, mean_age FROM m
