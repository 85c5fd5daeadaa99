WITH
-- include people
, steps AS (
    SELECT *, lag(new_value) OVER timeline AS old_value, row_number() OVER timeline AS place
    FROM (
        SELECT record_id, login_uuid, fetched_at, email, phone, cell, name_last AS last_name, login_username AS username
        FROM people WHERE login_uuid IS NOT NULL
    ) UNPIVOT INCLUDE NULLS (new_value FOR field_name IN (email, phone, cell, last_name, username))
    WINDOW timeline AS (PARTITION BY login_uuid, field_name ORDER BY fetched_at, record_id)
)
SELECT record_id, field_name, login_uuid, fetched_at AS changed_at,
       CASE WHEN old_value IS NULL THEN 'set' WHEN new_value IS NULL THEN 'cleared' ELSE 'changed' END AS change_type,
       old_value, new_value
FROM steps
WHERE place > 1 AND old_value IS DISTINCT FROM new_value
