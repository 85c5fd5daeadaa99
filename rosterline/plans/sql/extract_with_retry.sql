WITH
-- include attempts
, first_success AS (
    SELECT * FROM attempts WHERE outcome = 'landed' AND attempt IN (1, 2)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt) = 1
)
SELECT request_id, coalesce(attempt, 2) AS attempts_made, attempt IS NOT NULL AS landed,
       answered_at AS fetched_at, sha256(body) AS body_sha256
FROM api_requests LEFT JOIN first_success USING (request_id)
