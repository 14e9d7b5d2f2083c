-- One row per record: text in normal form C with single spaces, missing values as NULL, real birth dates.
WITH p AS (SELECT DISTINCT *, CASE WHEN regexp_full_match(string_split(birth_date, '/')[1], '[0-9]{1,9}') THEN CAST(string_split(birth_date, '/')[1] AS INTEGER) END AS d, CASE WHEN regexp_full_match(string_split(birth_date, '/')[2], '[0-9]{1,9}') THEN CAST(string_split(birth_date, '/')[2] AS INTEGER) END AS m, CASE WHEN regexp_full_match(string_split(birth_date, '/')[3], '[0-9]{1,9}') THEN CAST(string_split(birth_date, '/')[3] AS INTEGER) END AS y FROM person_records)
SELECT record_id,
       id_number,
       nullif(nullif(trim(regexp_replace(nfc_normalize(first_name), '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' '), ''), '<NULL>') AS first_name,
       nullif(nullif(trim(regexp_replace(nfc_normalize(last_name), '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' '), ''), '<NULL>') AS last_name,
       nullif(nullif(trim(regexp_replace(nfc_normalize(parent_name_1), '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' '), ''), '<NULL>') AS parent_name_1,
       nullif(nullif(trim(regexp_replace(nfc_normalize(parent_name_2), '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' '), ''), '<NULL>') AS parent_name_2,
       nullif(nullif(trim(regexp_replace(nfc_normalize(gender), '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' '), ''), '<NULL>') AS gender,
       nullif(nullif(trim(regexp_replace(nfc_normalize(birth_city), '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' '), ''), '<NULL>') AS birth_city,
       CASE WHEN y BETWEEN 1 AND 2018 THEN TRY_CAST(printf('%04d-%02d-%02d', y, m, d) AS DATE) END AS birth_date,
       nullif(nullif(trim(regexp_replace(nfc_normalize(reg_city), '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' '), ''), '<NULL>') AS reg_city,
       nullif(nullif(trim(regexp_replace(nfc_normalize(reg_district), '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' '), ''), '<NULL>') AS reg_district,
       nullif(nullif(trim(regexp_replace(nfc_normalize(addr_city), '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' '), ''), '<NULL>') AS addr_city,
       nullif(nullif(trim(regexp_replace(nfc_normalize(addr_district), '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' '), ''), '<NULL>') AS addr_district,
       nullif(nullif(trim(regexp_replace(nfc_normalize(neighborhood), '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' '), ''), '<NULL>') AS neighborhood,
       nullif(nullif(trim(regexp_replace(nfc_normalize(street), '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' '), ''), '<NULL>') AS street,
       nullif(nullif(trim(regexp_replace(nfc_normalize(door_no), '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' '), ''), '<NULL>') AS door_no,
       nullif(nullif(trim(regexp_replace(nfc_normalize(extra), '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' '), ''), '<NULL>') AS extra,
       CASE WHEN y BETWEEN 1 AND 2018 THEN y END AS birth_year
FROM p
