-- Last one, two and three digits of each id number.
SELECT record_id, (((id_number % 10) + 10) % 10)::INTEGER AS last_1,
       (((id_number % 100) + 100) % 100)::INTEGER AS last_2,
       (((id_number % 1000) + 1000) % 1000)::INTEGER AS last_3
FROM (SELECT DISTINCT record_id, id_number FROM person_records)
