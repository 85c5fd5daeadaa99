WITH
-- include attempts
, sized AS (
    SELECT request_id, attempt,
           TRY_CAST(regexp_extract(url, '^[^?#]*\?(?:[^#]*?&)??results=([0-9]{1,9})(?:[&#]|$)', 1) AS INT) AS asked,
           TRY_CAST(body AS JSON) AS document,
           IF(json_type(document, '$.results') = 'ARRAY', json_array_length(document, '$.results')::INT, NULL)
               AS received
    FROM attempts WHERE outcome = 'landed'
)
SELECT request_id, attempt, asked, received, asked - coalesce(received, 0) AS shortfall
FROM sized
WHERE asked IS NOT NULL AND received IS DISTINCT FROM asked
