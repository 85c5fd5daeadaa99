WITH
-- include people
SELECT lower(trim(login_username, ' ')) AS username, count(DISTINCT login_uuid) AS accounts, count(*) AS records,
       count(DISTINCT login_username) AS spellings, first(login_uuid ORDER BY fetched_at, record_id) AS first_uuid
FROM people
WHERE username <> '' AND login_uuid IS NOT NULL
GROUP BY 1
HAVING accounts >= 2
