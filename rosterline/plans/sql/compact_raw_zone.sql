WITH stamped AS (
    SELECT *, regexp_extract(
        object_key, '^raw_data/people_data(\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{6})?)\.json$', 1
    ) AS stamp
    FROM raw_objects
)
SELECT object_id, object_key, timezone('UTC', TRY_CAST(stamp AS TIMESTAMP)) AS key_time,
       timezone('UTC', coalesce(key_time, stored_at))::DATE AS run_date, octet_length(payload) AS size_bytes,
       sha256(payload) AS payload_sha256
FROM stamped
