-- NULL, empty and edge-space counts per registry column.
WITH r AS (SELECT DISTINCT * FROM person_records),
q AS (
SELECT 'record_id' AS column_name, count(*) FILTER (WHERE record_id IS NULL) AS n_null, 0 AS n_empty, 0 AS n_edge_space FROM r
UNION ALL SELECT 'id_number' AS column_name, count(*) FILTER (WHERE id_number IS NULL) AS n_null, 0 AS n_empty, 0 AS n_edge_space FROM r
UNION ALL SELECT 'first_name', count(*) FILTER (WHERE first_name IS NULL), count(*) FILTER (WHERE first_name = ''), count(*) FILTER (WHERE starts_with(first_name, ' ') OR ends_with(first_name, ' ')) FROM r
UNION ALL SELECT 'last_name', count(*) FILTER (WHERE last_name IS NULL), count(*) FILTER (WHERE last_name = ''), count(*) FILTER (WHERE starts_with(last_name, ' ') OR ends_with(last_name, ' ')) FROM r
UNION ALL SELECT 'parent_name_1', count(*) FILTER (WHERE parent_name_1 IS NULL), count(*) FILTER (WHERE parent_name_1 = ''), count(*) FILTER (WHERE starts_with(parent_name_1, ' ') OR ends_with(parent_name_1, ' ')) FROM r
UNION ALL SELECT 'parent_name_2', count(*) FILTER (WHERE parent_name_2 IS NULL), count(*) FILTER (WHERE parent_name_2 = ''), count(*) FILTER (WHERE starts_with(parent_name_2, ' ') OR ends_with(parent_name_2, ' ')) FROM r
UNION ALL SELECT 'gender', count(*) FILTER (WHERE gender IS NULL), count(*) FILTER (WHERE gender = ''), count(*) FILTER (WHERE starts_with(gender, ' ') OR ends_with(gender, ' ')) FROM r
UNION ALL SELECT 'birth_city', count(*) FILTER (WHERE birth_city IS NULL), count(*) FILTER (WHERE birth_city = ''), count(*) FILTER (WHERE starts_with(birth_city, ' ') OR ends_with(birth_city, ' ')) FROM r
UNION ALL SELECT 'birth_date', count(*) FILTER (WHERE birth_date IS NULL), count(*) FILTER (WHERE birth_date = ''), count(*) FILTER (WHERE starts_with(birth_date, ' ') OR ends_with(birth_date, ' ')) FROM r
UNION ALL SELECT 'reg_city', count(*) FILTER (WHERE reg_city IS NULL), count(*) FILTER (WHERE reg_city = ''), count(*) FILTER (WHERE starts_with(reg_city, ' ') OR ends_with(reg_city, ' ')) FROM r
UNION ALL SELECT 'reg_district', count(*) FILTER (WHERE reg_district IS NULL), count(*) FILTER (WHERE reg_district = ''), count(*) FILTER (WHERE starts_with(reg_district, ' ') OR ends_with(reg_district, ' ')) FROM r
UNION ALL SELECT 'addr_city', count(*) FILTER (WHERE addr_city IS NULL), count(*) FILTER (WHERE addr_city = ''), count(*) FILTER (WHERE starts_with(addr_city, ' ') OR ends_with(addr_city, ' ')) FROM r
UNION ALL SELECT 'addr_district', count(*) FILTER (WHERE addr_district IS NULL), count(*) FILTER (WHERE addr_district = ''), count(*) FILTER (WHERE starts_with(addr_district, ' ') OR ends_with(addr_district, ' ')) FROM r
UNION ALL SELECT 'neighborhood', count(*) FILTER (WHERE neighborhood IS NULL), count(*) FILTER (WHERE neighborhood = ''), count(*) FILTER (WHERE starts_with(neighborhood, ' ') OR ends_with(neighborhood, ' ')) FROM r
UNION ALL SELECT 'street', count(*) FILTER (WHERE street IS NULL), count(*) FILTER (WHERE street = ''), count(*) FILTER (WHERE starts_with(street, ' ') OR ends_with(street, ' ')) FROM r
UNION ALL SELECT 'door_no', count(*) FILTER (WHERE door_no IS NULL), count(*) FILTER (WHERE door_no = ''), count(*) FILTER (WHERE starts_with(door_no, ' ') OR ends_with(door_no, ' ')) FROM r
UNION ALL SELECT 'extra', count(*) FILTER (WHERE extra IS NULL), count(*) FILTER (WHERE extra = ''), count(*) FILTER (WHERE starts_with(extra, ' ') OR ends_with(extra, ' ')) FROM r
)
SELECT column_name, (SELECT count(*) FROM r)::BIGINT AS n_records, n_null::BIGINT AS n_null, n_empty::BIGINT AS n_empty, n_edge_space::BIGINT AS n_edge_space FROM q
