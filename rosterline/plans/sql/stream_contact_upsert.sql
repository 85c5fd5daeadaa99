WITH
-- include people
SELECT login_uuid, last(email ORDER BY fetched_at, record_id) FILTER (email <> '') AS email,
       last(phone ORDER BY fetched_at, record_id) FILTER (phone <> '') AS phone,
       last(cell ORDER BY fetched_at, record_id) FILTER (cell <> '') AS cell,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM people
WHERE login_uuid IS NOT NULL
GROUP BY login_uuid
