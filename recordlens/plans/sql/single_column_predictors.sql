-- Accuracy per label, feature and split of predicting each value's commonest label in training.
WITH p AS (SELECT DISTINCT * FROM split_people),
labels AS (UNPIVOT (SELECT record_id, split, addr_city, reg_city, birth_city, gender, last_name FROM p) ON addr_city, reg_city, birth_city, gender, last_name INTO NAME label VALUE y),
features AS (SELECT record_id, split, feature, x FROM p UNPIVOT INCLUDE NULLS (x FOR feature IN (first_name, last_name, parent_name_1, parent_name_2, gender, birth_city, birth_date, reg_city, reg_district, addr_city, addr_district, neighborhood, street, door_no, extra))),
c AS (SELECT label, feature, l.split, x, y, count(*) AS n FROM labels l JOIN features f ON l.record_id = f.record_id AND l.split = f.split AND label <> feature GROUP BY ALL),
by_value AS (SELECT label, feature, x, y FROM c WHERE split = 'train' AND x IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY label, feature, x ORDER BY n DESC, y) = 1),
overall AS (SELECT label, y FROM (SELECT label, y, count(*) AS n FROM labels WHERE split = 'train' GROUP BY ALL) QUALIFY row_number() OVER (PARTITION BY label ORDER BY n DESC, y) = 1)
SELECT c.label, c.feature, c.split, sum(n)::BIGINT AS n_rows, sum(CASE WHEN coalesce(b.y, o.y) = c.y THEN n ELSE 0 END)::BIGINT AS n_correct,
       sum(CASE WHEN coalesce(b.y, o.y) = c.y THEN n ELSE 0 END) / sum(n) AS accuracy
FROM c LEFT JOIN by_value b ON c.label = b.label AND c.feature = b.feature AND c.x = b.x LEFT JOIN overall o ON c.label = o.label
GROUP BY ALL
