WITH
-- include people
SELECT 'users' AS table_name, record_id, login_uuid, gender, name_first AS first_name, name_last AS last_name,
       name_title AS title, email, login_username AS username
FROM people
UNION ALL BY NAME
SELECT 'addresses' AS table_name, record_id, login_uuid, street_name, street_number::VARCHAR AS street_number,
       city, state, country, postcode
FROM people
UNION ALL BY NAME
SELECT 'logins' AS table_name, record_id, login_uuid, login_username AS username FROM people
UNION ALL BY NAME
SELECT 'contacts' AS table_name, record_id, login_uuid, phone, cell FROM people
