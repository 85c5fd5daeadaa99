WITH
-- include people
, targets (table_name, column_name, source) AS (
    VALUES ('users', 'gender', 'gender'), ('users', 'first_name', 'name_first'), ('users', 'last_name', 'name_last'),
           ('users', 'title', 'name_title'), ('users', 'email', 'email'), ('users', 'username', 'login_username'),
           ('addresses', 'street_name', 'street_name'), ('addresses', 'street_number', 'street_number'),
           ('addresses', 'city', 'city'), ('addresses', 'state', 'state'), ('addresses', 'country', 'country'),
           ('addresses', 'postcode', 'postcode'), ('logins', 'username', 'login_username'),
           ('contacts', 'phone', 'phone'), ('contacts', 'cell', 'cell')
),
cells AS (
    FROM (SELECT record_id, COLUMNS(* EXCLUDE (record_id))::VARCHAR FROM deliveries)
    UNPIVOT INCLUDE NULLS (text FOR source IN (COLUMNS(* EXCLUDE (record_id))))
),
checked AS (
    SELECT *, source = 'login_username' AND text IS NULL AS is_missing, contains(text, chr(0)) AS has_nul,
           length(regexp_replace(text, '[\x{10000}-\x{10FFFF}]', '..', 'g')) > 255 AS is_too_long
    FROM cells
)
SELECT table_name, column_name, max(length(text))::INT AS longest, count(*) FILTER (is_missing) AS missing,
       count(*) FILTER (is_too_long) AS too_long, count(*) FILTER (has_nul) AS with_nul, 0::BIGINT AS wrong_type,
       min(record_id) FILTER (is_missing OR is_too_long OR has_nul) AS first_record_id
FROM targets LEFT JOIN checked USING (source)
GROUP BY table_name, column_name
