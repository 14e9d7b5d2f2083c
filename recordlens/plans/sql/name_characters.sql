-- One row per code point of given name followed by family name.
WITH p AS (SELECT DISTINCT record_id, first_name, last_name FROM person_records),
t AS (SELECT record_id, coalesce(first_name, '') || coalesce(last_name, '') AS s FROM p),
c AS (SELECT record_id, s, unnest(range(1, length(s) + 1)) AS position FROM t WHERE length(s) > 0)
SELECT record_id, position::INTEGER AS position, substr(s, position, 1) AS character FROM c
