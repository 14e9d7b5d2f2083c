-- Distinct lines per batch day of their first delivery, well-formed and malformed.
WITH f AS (SELECT line_id, received_at, line, TRY_CAST(nullif(regexp_extract(file_name, 'batch_day=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '') AS DATE) AS batch_day,
                  string_split(CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END, chr(9)) AS f FROM record_lines),
w AS (SELECT *, (len(f) = 17 AND regexp_full_match(f[1], '[0-9]{1,18}') AND (f[2] = '' OR regexp_full_match(f[2], '[0-9]{1,18}'))) AS ok FROM f WHERE batch_day IS NOT NULL),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line ORDER BY received_at, line_id) AS r FROM w) WHERE r = 1)
SELECT batch_day, count(*) FILTER (WHERE ok)::BIGINT AS n_well_formed, count(*) FILTER (WHERE NOT ok)::BIGINT AS n_malformed
FROM firsts GROUP BY 1
