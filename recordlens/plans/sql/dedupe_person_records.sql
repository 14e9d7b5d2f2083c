-- One row per registry record.
SELECT DISTINCT * FROM person_records
