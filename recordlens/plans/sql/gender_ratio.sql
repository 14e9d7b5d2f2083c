-- Female to male records.
SELECT count(*) FILTER (WHERE gender = 'K')::BIGINT AS n_k,
       count(*) FILTER (WHERE gender = 'E')::BIGINT AS n_e,
       CASE WHEN count(*) FILTER (WHERE gender = 'E') = 0 THEN NULL
            ELSE count(*) FILTER (WHERE gender = 'K') / count(*) FILTER (WHERE gender = 'E') END::DOUBLE AS ratio
FROM (SELECT DISTINCT record_id, gender FROM person_records)
