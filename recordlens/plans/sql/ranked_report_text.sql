-- The family-names-in-top-cities ranking as numbered report lines.
WITH ranked AS (
WITH p AS (SELECT DISTINCT record_id, addr_city, last_name FROM person_records WHERE addr_city IS NOT NULL),
i AS (SELECT addr_city, last_name AS last_name FROM p),
pop AS (SELECT addr_city, count(*)::BIGINT AS population FROM i GROUP BY 1),
top AS (SELECT addr_city, population, row_number() OVER (ORDER BY population DESC, addr_city)::INTEGER AS city_rank
        FROM pop ORDER BY population DESC, addr_city LIMIT 10),
c AS (SELECT addr_city, last_name, count(*)::BIGINT AS n FROM i WHERE last_name IS NOT NULL GROUP BY 1, 2),
r AS (SELECT top.addr_city, population, city_rank, last_name, n,
             row_number() OVER (PARTITION BY top.addr_city ORDER BY n DESC, last_name)::INTEGER AS item_rank
      FROM c JOIN top ON c.addr_city = top.addr_city)
SELECT addr_city, population, city_rank, last_name, n, item_rank FROM r WHERE item_rank <= 3
),
cities AS (SELECT addr_city, row_number() OVER (ORDER BY count(*) DESC, addr_city)::INTEGER AS city_rank
           FROM (SELECT DISTINCT record_id, addr_city FROM person_records WHERE addr_city IS NOT NULL)
           GROUP BY 1 ORDER BY count(*) DESC, addr_city LIMIT 10),
sizes AS (SELECT c.addr_city, c.city_rank, count(r.last_name) AS items
          FROM cities c LEFT JOIN ranked r ON r.addr_city = c.addr_city GROUP BY 1, 2),
starts AS (SELECT addr_city, city_rank,
                  2 + coalesce(sum(items + 2) OVER (ORDER BY city_rank ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start
           FROM sizes)
SELECT 1 AS line_no, 'top_last_names_in_top_cities' AS text
UNION ALL SELECT start::INTEGER, '----------' FROM starts
UNION ALL SELECT (start + 1)::INTEGER, addr_city FROM starts
UNION ALL SELECT (s.start + 1 + r.item_rank)::INTEGER, r.last_name || '   ' || CAST(r.n AS VARCHAR)
FROM ranked r JOIN starts s ON r.addr_city = s.addr_city
