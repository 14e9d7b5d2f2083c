-- The three family names most over-represented in each residence city.
WITH p AS (SELECT DISTINCT record_id, addr_city, last_name FROM person_records WHERE addr_city IS NOT NULL AND last_name IS NOT NULL),
c AS (SELECT addr_city, last_name, count(*) AS n FROM p GROUP BY ALL),
e AS (SELECT *, sum(n) OVER (PARTITION BY addr_city)::DOUBLE * sum(n) OVER (PARTITION BY last_name) / sum(n) OVER () AS expected FROM c),
s AS (SELECT *, round(n * ln(n / expected), 6) AS score FROM e)
SELECT addr_city, CAST(row_number() OVER w AS INTEGER) AS item_rank, last_name, n, expected, score FROM s WHERE score > 0
WINDOW w AS (PARTITION BY addr_city ORDER BY score DESC, last_name) QUALIFY row_number() OVER w <= 3
