-- Three most common given names in the ten most populous cities.
WITH p AS (SELECT DISTINCT record_id, addr_city, first_name FROM person_records WHERE addr_city IS NOT NULL),
i AS (SELECT addr_city, first_name AS first_name FROM p),
pop AS (SELECT addr_city, count(*)::BIGINT AS population FROM i GROUP BY 1),
top AS (SELECT addr_city, population, row_number() OVER (ORDER BY population DESC, addr_city)::INTEGER AS city_rank
        FROM pop ORDER BY population DESC, addr_city LIMIT 10),
c AS (SELECT addr_city, first_name, count(*)::BIGINT AS n FROM i WHERE first_name IS NOT NULL GROUP BY 1, 2),
r AS (SELECT top.addr_city, population, city_rank, first_name, n,
             row_number() OVER (PARTITION BY top.addr_city ORDER BY n DESC, first_name)::INTEGER AS item_rank
      FROM c JOIN top ON c.addr_city = top.addr_city)
SELECT addr_city, population, city_rank, first_name, n, item_rank FROM r WHERE item_rank <= 3
