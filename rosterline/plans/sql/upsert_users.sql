WITH
-- include people
, source AS (
    SELECT gender, name_first AS first_name, name_last AS last_name, name_title AS title, email,
           login_username AS username
    FROM people WHERE login_username IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY login_username ORDER BY fetched_at DESC, record_id DESC) = 1
)
SELECT *, IF(username IN (SELECT username FROM db_users), 'updated', 'inserted') AS action FROM source
UNION ALL BY NAME
SELECT *, 'kept' AS action FROM db_users ANTI JOIN source USING (username)
