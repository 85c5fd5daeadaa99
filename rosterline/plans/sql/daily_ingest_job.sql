WITH
-- include attempts
, documents AS (
    SELECT request_id AS object_id, TRY_CAST(body AS JSON) AS document
    FROM attempts WHERE attempt = 1 AND outcome = 'landed'
),
-- include elements
SELECT timezone('UTC', scheduled_at)::DATE AS run_date, count(DISTINCT request_id) AS requested,
       count(*) FILTER (documents.object_id IS NULL) AS failed, count(DISTINCT documents.object_id) AS landed,
       landed - count(DISTINCT valid_objects.object_id) AS rejected,
       count(pos) AS users_rows, count(pos) AS addresses_rows, count(pos) AS logins_rows, count(pos) AS contacts_rows,
       count(DISTINCT item ->> '$.login.username') AS usernames
FROM api_requests
LEFT JOIN documents ON documents.object_id = request_id
LEFT JOIN valid_objects ON valid_objects.object_id = request_id
LEFT JOIN records ON records.object_id = request_id
GROUP BY 1
