-- People per residence city, each in the city of their latest well-formed line.
WITH f AS (SELECT line_id, file_name, line_no, received_at, line,
                  string_split(CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END, chr(9)) AS f FROM record_lines),
ok AS (SELECT * FROM f WHERE len(f) = 17 AND regexp_full_match(f[1], '[0-9]{1,18}')
                       AND (f[2] = '' OR regexp_full_match(f[2], '[0-9]{1,18}'))),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY CAST(f[1] AS BIGINT) ORDER BY TRY_CAST(nullif(regexp_extract(file_name, 'batch_day=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '') AS DATE) DESC, received_at DESC, line_id DESC) AS r FROM ok) WHERE r = 1)
SELECT f[12] AS addr_city, count(*)::BIGINT AS n FROM latest WHERE f[12] <> '' GROUP BY 1
