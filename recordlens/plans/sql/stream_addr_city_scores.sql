-- Every well-formed line's residence city and the one that its district speaks for.
WITH p AS (SELECT DISTINCT record_id, addr_city, addr_district AS v FROM split_people WHERE split = 'train' AND addr_city IS NOT NULL),
k AS (SELECT addr_city, count(*) AS n, count(v) AS s FROM p GROUP BY 1),
seen AS (SELECT DISTINCT v FROM p WHERE v IS NOT NULL),
c AS (SELECT addr_city, v, count(*) AS x FROM p GROUP BY ALL),
asked AS (SELECT v FROM seen WHERE v <> '' UNION ALL SELECT NULL),
scores AS (SELECT asked.v, k.addr_city, round(ln((n + 1) / ((SELECT sum(n) FROM k) + (SELECT count(*) FROM k)))
                  + CASE WHEN asked.v IS NULL THEN 0 ELSE ln((coalesce(x, 0) + 1) / (s + (SELECT count(*) FROM seen))) END, 9) AS score
           FROM asked CROSS JOIN k LEFT JOIN c ON c.v = asked.v AND c.addr_city = k.addr_city),
best AS (SELECT v, addr_city AS predicted, exp(score) / sum(exp(score)) OVER (PARTITION BY v) AS probability FROM scores
         QUALIFY row_number() OVER (PARTITION BY v ORDER BY score DESC, addr_city) = 1),
f AS (SELECT line_id, string_split(CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END, chr(9)) AS f FROM record_lines),
ok AS (SELECT * FROM f WHERE len(f) = 17 AND regexp_full_match(f[1], '[0-9]{1,18}') AND (f[2] = '' OR regexp_full_match(f[2], '[0-9]{1,18}')))
SELECT line_id, f[12] AS addr_city, predicted, probability
FROM ok JOIN best ON best.v IS NOT DISTINCT FROM CASE WHEN f[13] IN (SELECT v FROM asked) THEN f[13] END
