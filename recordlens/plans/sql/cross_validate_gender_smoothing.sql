-- Five-fold accuracy of gender from given name, one Naive Bayes model for each smoothing and fold left out.
WITH p AS (SELECT DISTINCT record_id, split, gender, first_name AS v FROM split_people WHERE gender IS NOT NULL),
r AS (SELECT *, (('0x' || substr(md5('42:' || record_id), 1, 8))::BIGINT % 5)::INTEGER AS fold FROM p),
folds AS (SELECT DISTINCT fold FROM r),
t AS (SELECT f.fold AS o, gender, v FROM folds f JOIN r ON r.fold <> f.fold),
k AS (SELECT o, gender, count(*) AS n, count(v) AS s FROM t GROUP BY ALL),
sizes AS (SELECT o, sum(n) AS all_n, count(*) AS k FROM k GROUP BY 1),
width AS (SELECT o, count(DISTINCT v) AS w FROM t GROUP BY 1),
c AS (SELECT o, gender, v, count(*) AS x FROM t WHERE v IS NOT NULL GROUP BY ALL),
seen AS (SELECT DISTINCT o, v FROM c),
asked AS (SELECT DISTINCT fold AS o, v FROM r),
scores AS (SELECT a, asked.o, asked.v, k.gender, round(ln((n + a) / (all_n + k * a)) + CASE WHEN seen.v IS NULL THEN 0 ELSE ln((coalesce(x, 0) + a) / (s + w * a)) END, 9) AS score
           FROM asked JOIN k USING (o) JOIN sizes USING (o) JOIN width USING (o) CROSS JOIN (SELECT unnest([0.1::DOUBLE, 1, 10, 100]) AS a)
           LEFT JOIN seen ON seen.o = asked.o AND seen.v = asked.v LEFT JOIN c ON c.o = asked.o AND c.v = asked.v AND c.gender = k.gender),
best AS (SELECT a, o, v, gender FROM scores QUALIFY row_number() OVER (PARTITION BY a, o, v ORDER BY score DESC, gender) = 1),
judged AS (SELECT a, fold, count(*) AS n_rows, count(*) FILTER (r.gender = best.gender) AS n_correct
           FROM r JOIN best ON o = fold AND r.v IS NOT DISTINCT FROM best.v GROUP BY ALL)
SELECT a AS smoothing, fold, n_rows, n_correct, n_correct / n_rows AS accuracy,
       a = (SELECT a FROM judged GROUP BY a ORDER BY sum(n_correct) DESC, a LIMIT 1) AS best FROM judged
