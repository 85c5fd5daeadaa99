SELECT *, count(*) AS copies
FROM (
    SELECT 'users' AS table_name, * FROM db_users
    UNION ALL BY NAME SELECT 'addresses' AS table_name, * FROM db_addresses
    UNION ALL BY NAME SELECT 'logins' AS table_name, * FROM db_logins
    UNION ALL BY NAME SELECT 'contacts' AS table_name, * FROM db_contacts
)
GROUP BY ALL
