-- Residents, arrivals and departures per month and city, from everyone's city at each month's end.
WITH f AS (SELECT line_id, received_at, TRY_CAST(nullif(regexp_extract(file_name, 'batch_day=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '') AS DATE) AS batch_day,
                  string_split(CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END, chr(9)) AS f FROM record_lines),
ok AS (SELECT CAST(f[1] AS BIGINT) AS record_id, f[12] AS city, CAST(date_trunc('month', batch_day) AS DATE) AS month, batch_day, received_at, line_id
       FROM f WHERE batch_day IS NOT NULL AND len(f) = 17 AND regexp_full_match(f[1], '[0-9]{1,18}') AND (f[2] = '' OR regexp_full_match(f[2], '[0-9]{1,18}'))),
months AS (SELECT CAST(unnest(generate_series(min(month) - INTERVAL 1 MONTH, max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM ok),
every AS (SELECT DISTINCT record_id, addr_city AS city, DATE '0001-01-01' AS month, DATE '0001-01-01' AS batch_day, NULL::TIMESTAMPTZ AS received_at, 0 AS line_id FROM person_records
          UNION ALL SELECT * FROM ok),
held AS (SELECT m.month, record_id, arg_max(coalesce(city, ''), (batch_day, coalesce(received_at, TIMESTAMPTZ '0001-01-01'), line_id)) AS city
       FROM months m JOIN every e ON e.month <= m.month GROUP BY ALL),
steps AS (SELECT a.month, a.city AS now, coalesce(b.city, '') AS before FROM held a LEFT JOIN held b ON b.record_id = a.record_id AND b.month = a.month - INTERVAL 1 MONTH
          WHERE a.month > (SELECT min(month) FROM months)),
parts AS (SELECT month, now AS addr_city, 1 AS r, CASE WHEN now <> before THEN 1 ELSE 0 END AS a, 0 AS d FROM steps
          UNION ALL SELECT month, before, 0, 0, 1 FROM steps WHERE now <> before)
SELECT month, addr_city, sum(r)::BIGINT AS residents, sum(a)::BIGINT AS arrivals, sum(d)::BIGINT AS departures FROM parts WHERE addr_city <> '' GROUP BY ALL
