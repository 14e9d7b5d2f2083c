-- Training districts coded 1.. in code-point order.
WITH d AS (SELECT addr_district, row_number() OVER (ORDER BY addr_district)::INTEGER AS code
      FROM (SELECT DISTINCT addr_district FROM split_people WHERE split = 'train' AND addr_district IS NOT NULL))
SELECT addr_district, code FROM d
