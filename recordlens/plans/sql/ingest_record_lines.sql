-- One typed row per distinct well-formed line text, its first delivery.
WITH f AS (SELECT line_id, file_name, line_no, received_at, line,
                  string_split(CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END, chr(9)) AS f FROM record_lines),
ok AS (SELECT * FROM f WHERE len(f) = 17 AND regexp_full_match(f[1], '[0-9]{1,18}')
                       AND (f[2] = '' OR regexp_full_match(f[2], '[0-9]{1,18}'))),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line ORDER BY TRY_CAST(nullif(regexp_extract(file_name, 'batch_day=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '') AS DATE), received_at, line_id) AS r FROM ok) WHERE r = 1)
SELECT line_id, received_at,
       CAST(f[1] AS BIGINT) AS record_id,
       CASE WHEN f[2] = '' THEN NULL ELSE CAST(f[2] AS BIGINT) END AS id_number,
       f[3] AS first_name,
       f[4] AS last_name,
       f[5] AS parent_name_1,
       f[6] AS parent_name_2,
       f[7] AS gender,
       f[8] AS birth_city,
       f[9] AS birth_date,
       f[10] AS reg_city,
       f[11] AS reg_district,
       f[12] AS addr_city,
       f[13] AS addr_district,
       f[14] AS neighborhood,
       f[15] AS street,
       f[16] AS door_no,
       f[17] AS extra
FROM firsts
