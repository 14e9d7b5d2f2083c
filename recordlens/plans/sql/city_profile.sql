-- One profile row per residence city.
WITH p AS (SELECT DISTINCT record_id, addr_city, gender, birth_date, last_name FROM person_records WHERE addr_city IS NOT NULL),
d AS (SELECT *, 
  CASE WHEN regexp_full_match(string_split(birth_date, '/')[1], '[0-9]{1,9}') THEN CAST(string_split(birth_date, '/')[1] AS INTEGER) END AS day,
  CASE WHEN regexp_full_match(string_split(birth_date, '/')[2], '[0-9]{1,9}') THEN CAST(string_split(birth_date, '/')[2] AS INTEGER) END AS month,
  CASE WHEN regexp_full_match(string_split(birth_date, '/')[3], '[0-9]{1,9}') THEN CAST(string_split(birth_date, '/')[3] AS INTEGER) END AS year FROM p),
s AS (SELECT addr_city, count(*)::BIGINT AS residents,
             CASE WHEN count(*) FILTER (WHERE gender IN ('E', 'K')) = 0 THEN NULL
                  ELSE count(*) FILTER (WHERE gender = 'E') / count(*) FILTER (WHERE gender IN ('E', 'K')) END::DOUBLE AS share_e,
             avg(CASE WHEN 2018 - year >= 0 THEN 2018 - year END)::DOUBLE AS mean_age,
             count(*) FILTER (WHERE year IS NULL)::BIGINT AS n_missing_year
      FROM d GROUP BY 1),
c AS (SELECT addr_city, last_name, count(*) AS n FROM p WHERE last_name IS NOT NULL GROUP BY 1, 2),
t AS (SELECT addr_city, last_name AS top_last_name FROM
      (SELECT *, row_number() OVER (PARTITION BY addr_city ORDER BY n DESC, last_name) AS r FROM c) WHERE r = 1)
SELECT s.addr_city, residents, share_e, mean_age, n_missing_year, top_last_name FROM s LEFT JOIN t ON s.addr_city = t.addr_city
