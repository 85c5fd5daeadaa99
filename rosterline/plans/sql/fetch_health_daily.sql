WITH
-- include attempts
SELECT timezone('UTC', answered_at)::DATE AS answer_date, host, count(*) AS attempts,
       count(*) FILTER (outcome = 'landed') AS successes, count(*) FILTER (outcome = 'timeout') AS timeouts,
       count(*) FILTER (outcome = 'connection_error') AS connection_errors,
       count(*) FILTER (outcome = 'http_error') AS http_errors, count(*) FILTER (outcome = 'no_payload') AS no_payload,
       count(*) FILTER (attempt > 1) AS retries, avg(wait_ms) AS mean_wait_ms, max(wait_ms) AS max_wait_ms
FROM attempts
GROUP BY ALL
