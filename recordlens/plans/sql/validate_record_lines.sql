-- Malformed record lines with their reason.
WITH f AS (SELECT line_id, file_name, line_no, line,
                  string_split(CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END, chr(9)) AS f FROM record_lines),
r AS (SELECT *, CASE WHEN len(f) <> 17 THEN 'field_count'
                     WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'bad_record_id'
                     WHEN f[2] <> '' AND NOT regexp_full_match(f[2], '[0-9]{1,18}') THEN 'bad_id_number' END AS reason FROM f)
SELECT line_id, file_name, line_no, reason, line FROM r WHERE reason IS NOT NULL
