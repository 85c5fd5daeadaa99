WITH
-- include attempts
SELECT requests.request_id, coalesce(outcome, 'no_answer') AS outcome,
       IF(outcome = 'landed', answered_at, NULL) AS fetched_at,
       IF(outcome = 'landed', timezone('UTC', scheduled_at)::DATE, NULL) AS run_date,
       IF(outcome = 'landed', sha256(body), NULL) AS body_sha256
FROM api_requests AS requests LEFT JOIN attempts ON attempts.request_id = requests.request_id AND attempt = 1
