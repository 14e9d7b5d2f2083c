-- Records whose id number is missing, not 11 digits, or odd.
WITH p AS (SELECT DISTINCT record_id, id_number FROM person_records),
r AS (SELECT record_id, id_number,
             CASE WHEN id_number IS NULL THEN 'missing'
                  WHEN id_number NOT BETWEEN 10000000000 AND 99999999999 THEN 'length'
                  WHEN id_number % 2 = 1 THEN 'odd' END AS reason FROM p)
SELECT * FROM r WHERE reason IS NOT NULL
