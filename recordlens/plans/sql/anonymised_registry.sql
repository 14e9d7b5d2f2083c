-- People by description, at the first of three levels where ten or more share it.
WITH p AS (SELECT DISTINCT record_id, gender, addr_city, addr_district,
                  CASE WHEN regexp_full_match(string_split(birth_date, '/')[3], '[0-9]{1,9}') THEN CAST(string_split(birth_date, '/')[3] AS INTEGER) END AS y FROM person_records),
a AS (SELECT *, y // 10 * 10 AS d, count(*) OVER (PARTITION BY gender, y, addr_city, addr_district) AS n FROM p),
b AS (SELECT *, count(*) OVER (PARTITION BY gender, d, addr_city) AS m FROM a WHERE n < 10),
c AS (SELECT *, count(*) OVER (PARTITION BY gender, d) AS k FROM b WHERE m < 10)
SELECT 1 AS level, gender, y AS birth_from, y AS birth_to, addr_city, addr_district, count(*) AS n_people FROM a WHERE n >= 10 GROUP BY ALL
UNION ALL SELECT 2, gender, d, d + 9, addr_city, NULL, count(*) FROM b WHERE m >= 10 GROUP BY ALL
UNION ALL SELECT 3, gender, d, d + 9, NULL, NULL, count(*) FROM c WHERE k >= 10 GROUP BY ALL
