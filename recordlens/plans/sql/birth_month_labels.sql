-- Raw month token per record.
SELECT record_id, coalesce(nullif(string_split(birth_date, '/')[2], ''), 'censored') AS month FROM (SELECT DISTINCT record_id, birth_date FROM person_records)
