-- Distinct residence district values.
SELECT DISTINCT addr_district FROM person_records
