-- The three most frequent code points across given and family names.
WITH p AS (SELECT DISTINCT record_id, first_name, last_name FROM person_records),
c AS (SELECT unnest(string_split(coalesce(first_name, '') || coalesce(last_name, ''), '')) AS character FROM p),
n AS (SELECT character, count(*)::BIGINT AS n FROM c WHERE character <> '' GROUP BY 1)
SELECT character, n, row_number() OVER (ORDER BY n DESC, character)::INTEGER AS rank
FROM n ORDER BY n DESC, character LIMIT 3
