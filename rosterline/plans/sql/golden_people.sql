WITH RECURSIVE
-- include people, clusters
SELECT cluster_id, count(*) AS records, count(DISTINCT login_uuid) AS accounts, max(fetched_at) AS last_seen,
       last(name_first ORDER BY fetched_at, record_id) FILTER (name_first <> '') AS first_name,
       last(name_last ORDER BY fetched_at, record_id) FILTER (name_last <> '') AS last_name,
       last(email ORDER BY fetched_at, record_id) FILTER (email <> '') AS email,
       last(phone ORDER BY fetched_at, record_id) FILTER (phone <> '') AS phone,
       last(cell ORDER BY fetched_at, record_id) FILTER (cell <> '') AS cell
FROM clustered
GROUP BY cluster_id
