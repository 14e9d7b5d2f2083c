-- District names found in two or more cities.
WITH p AS (SELECT DISTINCT record_id, addr_city, addr_district FROM person_records WHERE addr_city IS NOT NULL AND addr_district IS NOT NULL)
SELECT addr_district, count(DISTINCT addr_city)::BIGINT AS n_cities, count(*)::BIGINT AS n_records
FROM p GROUP BY 1 HAVING count(DISTINCT addr_city) >= 2
