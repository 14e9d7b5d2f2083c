-- NULL, empty and edge-space counts per column of each ready-made split.
WITH r AS (SELECT DISTINCT * FROM split_people)
SELECT split, 'record_id' AS column_name, count(*) AS n_records, count(*) FILTER (record_id IS NULL) AS n_null, 0 AS n_empty, 0 AS n_edge_space FROM r GROUP BY split
UNION ALL SELECT split, 'id_number' AS column_name, count(*) AS n_records, count(*) FILTER (id_number IS NULL) AS n_null, 0 AS n_empty, 0 AS n_edge_space FROM r GROUP BY split
UNION ALL SELECT split, 'first_name' AS column_name, count(*) AS n_records, count(*) FILTER (first_name IS NULL) AS n_null, count(*) FILTER (first_name = '') AS n_empty, count(*) FILTER (prefix(first_name, ' ') OR suffix(first_name, ' ')) AS n_edge_space FROM r GROUP BY split
UNION ALL SELECT split, 'last_name' AS column_name, count(*) AS n_records, count(*) FILTER (last_name IS NULL) AS n_null, count(*) FILTER (last_name = '') AS n_empty, count(*) FILTER (prefix(last_name, ' ') OR suffix(last_name, ' ')) AS n_edge_space FROM r GROUP BY split
UNION ALL SELECT split, 'parent_name_1' AS column_name, count(*) AS n_records, count(*) FILTER (parent_name_1 IS NULL) AS n_null, count(*) FILTER (parent_name_1 = '') AS n_empty, count(*) FILTER (prefix(parent_name_1, ' ') OR suffix(parent_name_1, ' ')) AS n_edge_space FROM r GROUP BY split
UNION ALL SELECT split, 'parent_name_2' AS column_name, count(*) AS n_records, count(*) FILTER (parent_name_2 IS NULL) AS n_null, count(*) FILTER (parent_name_2 = '') AS n_empty, count(*) FILTER (prefix(parent_name_2, ' ') OR suffix(parent_name_2, ' ')) AS n_edge_space FROM r GROUP BY split
UNION ALL SELECT split, 'gender' AS column_name, count(*) AS n_records, count(*) FILTER (gender IS NULL) AS n_null, count(*) FILTER (gender = '') AS n_empty, count(*) FILTER (prefix(gender, ' ') OR suffix(gender, ' ')) AS n_edge_space FROM r GROUP BY split
UNION ALL SELECT split, 'birth_city' AS column_name, count(*) AS n_records, count(*) FILTER (birth_city IS NULL) AS n_null, count(*) FILTER (birth_city = '') AS n_empty, count(*) FILTER (prefix(birth_city, ' ') OR suffix(birth_city, ' ')) AS n_edge_space FROM r GROUP BY split
UNION ALL SELECT split, 'birth_date' AS column_name, count(*) AS n_records, count(*) FILTER (birth_date IS NULL) AS n_null, count(*) FILTER (birth_date = '') AS n_empty, count(*) FILTER (prefix(birth_date, ' ') OR suffix(birth_date, ' ')) AS n_edge_space FROM r GROUP BY split
UNION ALL SELECT split, 'reg_city' AS column_name, count(*) AS n_records, count(*) FILTER (reg_city IS NULL) AS n_null, count(*) FILTER (reg_city = '') AS n_empty, count(*) FILTER (prefix(reg_city, ' ') OR suffix(reg_city, ' ')) AS n_edge_space FROM r GROUP BY split
UNION ALL SELECT split, 'reg_district' AS column_name, count(*) AS n_records, count(*) FILTER (reg_district IS NULL) AS n_null, count(*) FILTER (reg_district = '') AS n_empty, count(*) FILTER (prefix(reg_district, ' ') OR suffix(reg_district, ' ')) AS n_edge_space FROM r GROUP BY split
UNION ALL SELECT split, 'addr_city' AS column_name, count(*) AS n_records, count(*) FILTER (addr_city IS NULL) AS n_null, count(*) FILTER (addr_city = '') AS n_empty, count(*) FILTER (prefix(addr_city, ' ') OR suffix(addr_city, ' ')) AS n_edge_space FROM r GROUP BY split
UNION ALL SELECT split, 'addr_district' AS column_name, count(*) AS n_records, count(*) FILTER (addr_district IS NULL) AS n_null, count(*) FILTER (addr_district = '') AS n_empty, count(*) FILTER (prefix(addr_district, ' ') OR suffix(addr_district, ' ')) AS n_edge_space FROM r GROUP BY split
UNION ALL SELECT split, 'neighborhood' AS column_name, count(*) AS n_records, count(*) FILTER (neighborhood IS NULL) AS n_null, count(*) FILTER (neighborhood = '') AS n_empty, count(*) FILTER (prefix(neighborhood, ' ') OR suffix(neighborhood, ' ')) AS n_edge_space FROM r GROUP BY split
UNION ALL SELECT split, 'street' AS column_name, count(*) AS n_records, count(*) FILTER (street IS NULL) AS n_null, count(*) FILTER (street = '') AS n_empty, count(*) FILTER (prefix(street, ' ') OR suffix(street, ' ')) AS n_edge_space FROM r GROUP BY split
UNION ALL SELECT split, 'door_no' AS column_name, count(*) AS n_records, count(*) FILTER (door_no IS NULL) AS n_null, count(*) FILTER (door_no = '') AS n_empty, count(*) FILTER (prefix(door_no, ' ') OR suffix(door_no, ' ')) AS n_edge_space FROM r GROUP BY split
UNION ALL SELECT split, 'extra' AS column_name, count(*) AS n_records, count(*) FILTER (extra IS NULL) AS n_null, count(*) FILTER (extra = '') AS n_empty, count(*) FILTER (prefix(extra, ' ') OR suffix(extra, ' ')) AS n_edge_space FROM r GROUP BY split
