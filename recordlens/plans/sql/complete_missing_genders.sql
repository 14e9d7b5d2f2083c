-- Missing genders from given names: Naive Bayes on the records whose gender is known.
WITH p AS (SELECT DISTINCT record_id, gender, first_name FROM person_records),
k AS (SELECT gender, count(*) AS n, count(first_name) AS s FROM p WHERE gender IS NOT NULL GROUP BY 1),
names AS (SELECT DISTINCT first_name FROM p WHERE gender IS NOT NULL AND first_name IS NOT NULL),
c AS (SELECT gender, first_name, count(*) AS x FROM p WHERE gender IS NOT NULL GROUP BY ALL),
scores AS (SELECT first_name, gender, round(ln((n + 1) / ((SELECT sum(n) FROM k) + (SELECT count(*) FROM k)))
                                            + ln((coalesce(x, 0) + 1) / (s + (SELECT count(*) FROM names))), 9) AS score
           FROM names CROSS JOIN k LEFT JOIN c USING (gender, first_name)),
best AS (SELECT first_name, gender, exp(score) / sum(exp(score)) OVER (PARTITION BY first_name) AS probability FROM scores
         QUALIFY row_number() OVER (PARTITION BY first_name ORDER BY score DESC, gender) = 1)
SELECT record_id, coalesce(p.gender, b.gender) AS gender, CASE WHEN p.gender IS NOT NULL THEN 'given' WHEN b.gender IS NOT NULL THEN 'name' ELSE 'unknown' END AS source,
       CASE WHEN p.gender IS NULL THEN probability END AS probability
FROM p LEFT JOIN best b USING (first_name)
