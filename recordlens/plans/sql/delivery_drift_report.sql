-- Distance between the values delivered each month and those of the training people, per column.
WITH t AS (SELECT DISTINCT record_id, first_name, last_name, gender, birth_city, reg_city, reg_district, addr_city, addr_district FROM split_people WHERE split = 'train'),
known AS (SELECT 'first_name' AS column_name, coalesce(first_name, '') AS value FROM t
  UNION ALL SELECT 'last_name' AS column_name, coalesce(last_name, '') AS value FROM t
  UNION ALL SELECT 'gender' AS column_name, coalesce(gender, '') AS value FROM t
  UNION ALL SELECT 'birth_city' AS column_name, coalesce(birth_city, '') AS value FROM t
  UNION ALL SELECT 'reg_city' AS column_name, coalesce(reg_city, '') AS value FROM t
  UNION ALL SELECT 'reg_district' AS column_name, coalesce(reg_district, '') AS value FROM t
  UNION ALL SELECT 'addr_city' AS column_name, coalesce(addr_city, '') AS value FROM t
  UNION ALL SELECT 'addr_district' AS column_name, coalesce(addr_district, '') AS value FROM t),
f AS (SELECT DISTINCT file_name, TRY_CAST(nullif(regexp_extract(file_name, 'batch_day=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '') AS DATE) AS batch_day,
             string_split(CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END, chr(9)) AS f FROM record_lines),
ok AS (SELECT CAST(date_trunc('month', batch_day) AS DATE) AS month, f FROM f WHERE batch_day IS NOT NULL AND len(f) = 17 AND regexp_full_match(f[1], '[0-9]{1,18}')
                       AND (f[2] = '' OR regexp_full_match(f[2], '[0-9]{1,18}'))),
delivered AS (SELECT month, 'first_name' AS column_name, f[3] AS value FROM ok
  UNION ALL SELECT month, 'last_name' AS column_name, f[4] AS value FROM ok
  UNION ALL SELECT month, 'gender' AS column_name, f[7] AS value FROM ok
  UNION ALL SELECT month, 'birth_city' AS column_name, f[8] AS value FROM ok
  UNION ALL SELECT month, 'reg_city' AS column_name, f[10] AS value FROM ok
  UNION ALL SELECT month, 'reg_district' AS column_name, f[11] AS value FROM ok
  UNION ALL SELECT month, 'addr_city' AS column_name, f[12] AS value FROM ok
  UNION ALL SELECT month, 'addr_district' AS column_name, f[13] AS value FROM ok),
p AS (SELECT column_name, value, count(*) / (SELECT count(*) FROM t) AS share FROM known GROUP BY ALL),
m AS (SELECT month, count(*) AS n_lines FROM ok GROUP BY ALL),
q AS (SELECT month, column_name, value, count(*) AS n FROM delivered GROUP BY ALL),
every AS (SELECT month, column_name, value FROM p CROSS JOIN m UNION SELECT month, column_name, value FROM q)
SELECT month, column_name, max(n_lines) AS n_lines, sum(CASE WHEN share IS NULL THEN n ELSE 0 END)::BIGINT AS n_unseen,
       sum(abs(coalesce(n, 0) / n_lines - coalesce(share, 0))) / 2 AS distance
FROM every JOIN m USING (month) LEFT JOIN p USING (column_name, value) LEFT JOIN q USING (month, column_name, value) GROUP BY ALL
