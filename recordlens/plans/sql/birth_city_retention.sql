-- People born in each city and how many still live or are registered there.
WITH p AS (SELECT DISTINCT record_id, birth_city, addr_city, reg_city FROM person_records WHERE birth_city IS NOT NULL)
SELECT birth_city, count(*)::BIGINT AS n_born,
       count(*) FILTER (WHERE addr_city = birth_city)::BIGINT AS n_living_there,
       count(*) FILTER (WHERE reg_city = birth_city)::BIGINT AS n_registered_there,
       (count(*) FILTER (WHERE addr_city = birth_city) / count(*))::DOUBLE AS share_living_there,
       (count(*) FILTER (WHERE reg_city = birth_city) / count(*))::DOUBLE AS share_registered_there
FROM p GROUP BY 1
