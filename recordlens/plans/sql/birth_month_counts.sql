-- Records per raw month token.
SELECT coalesce(nullif(string_split(birth_date, '/')[2], ''), 'censored') AS month, count(*)::BIGINT AS n
FROM (SELECT DISTINCT record_id, birth_date FROM person_records) GROUP BY 1
