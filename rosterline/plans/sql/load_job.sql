WITH
-- include raw_documents, elements, loaded_rows
SELECT 'users' AS table_name, *
FROM (FROM db_users UNION ALL BY NAME SELECT gender, first_name, last_name, title, email, username FROM loaded)
UNION ALL BY NAME
SELECT 'addresses' AS table_name, *
FROM (FROM db_addresses UNION ALL BY NAME SELECT street_name, street_number, city, state, country, postcode FROM loaded)
UNION ALL BY NAME
SELECT 'logins' AS table_name, * FROM (FROM db_logins UNION ALL BY NAME SELECT username FROM loaded)
UNION ALL BY NAME
SELECT 'contacts' AS table_name, * FROM (FROM db_contacts UNION ALL BY NAME SELECT phone, cell FROM loaded)
