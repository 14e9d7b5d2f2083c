-- People living outside their registration city, per city pair.
WITH p AS (SELECT DISTINCT record_id, reg_city, addr_city FROM person_records WHERE reg_city IS NOT NULL AND addr_city IS NOT NULL),
c AS (SELECT reg_city, addr_city, count(*)::BIGINT AS n FROM p GROUP BY 1, 2),
s AS (SELECT *, (n / sum(n) OVER (PARTITION BY reg_city))::DOUBLE AS share FROM c)
SELECT reg_city, addr_city, n, share FROM s WHERE reg_city <> addr_city
