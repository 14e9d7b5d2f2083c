-- Residence addresses of every record over time, from the registry row and the delivered lines.
WITH f AS (SELECT line_id, received_at, TRY_CAST(nullif(regexp_extract(file_name, 'batch_day=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '') AS DATE) AS batch_day,
                  string_split(CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END, chr(9)) AS f FROM record_lines),
ok AS (SELECT * FROM f WHERE batch_day IS NOT NULL AND len(f) = 17 AND regexp_full_match(f[1], '[0-9]{1,18}')
                       AND (f[2] = '' OR regexp_full_match(f[2], '[0-9]{1,18}'))),
every AS (
  SELECT DISTINCT record_id, coalesce(addr_city, '') AS c, coalesce(addr_district, '') AS d, coalesce(neighborhood, '') AS n, coalesce(street, '') AS s,
         coalesce(door_no, '') AS h, NULL::DATE AS batch_day, NULL::TIMESTAMPTZ AS received_at, NULL::BIGINT AS line_id, 0 AS later FROM person_records
  UNION ALL SELECT CAST(f[1] AS BIGINT), f[12], f[13], f[14], f[15], f[16], batch_day, received_at, line_id, 1 FROM ok),
turns AS (SELECT *, row_number() OVER w AS place, lag([c, d, n, s, h]) OVER w AS before FROM every
          WINDOW w AS (PARTITION BY record_id ORDER BY later, batch_day, received_at, line_id)),
moves AS (SELECT * FROM turns WHERE before IS NULL OR before <> [c, d, n, s, h])
SELECT record_id, CAST(row_number() OVER w AS INTEGER) AS version, c AS addr_city, d AS addr_district, n AS neighborhood, s AS street, h AS door_no,
       batch_day AS valid_from, lead(batch_day) OVER w AS valid_to
FROM moves WINDOW w AS (PARTITION BY record_id ORDER BY place)
