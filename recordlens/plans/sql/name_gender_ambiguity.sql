-- Given names used by both genders.
WITH p AS (SELECT DISTINCT record_id, first_name, gender FROM person_records WHERE first_name IS NOT NULL),
c AS (SELECT first_name, count(*) FILTER (WHERE gender = 'E')::BIGINT AS n_e, count(*) FILTER (WHERE gender = 'K')::BIGINT AS n_k
      FROM p GROUP BY 1)
SELECT first_name, n_e, n_k, (n_e / (n_e + n_k))::DOUBLE AS share_e FROM c WHERE n_e > 0 AND n_k > 0
