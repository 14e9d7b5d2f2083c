-- Records per gender value; copies of a record count once.
SELECT gender, count(*)::BIGINT AS n
FROM (SELECT DISTINCT record_id, gender FROM person_records)
GROUP BY gender
