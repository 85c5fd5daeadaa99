SELECT requests.request_id, scheduled_at, attempt IS NOT NULL AS in_time, attempt, answered_at
FROM api_requests AS requests
LEFT JOIN api_responses AS answers
    ON answers.request_id = requests.request_id AND http_status BETWEEN 200 AND 299
    AND answered_at BETWEEN scheduled_at AND scheduled_at + INTERVAL 15 MINUTE
QUALIFY row_number() OVER (PARTITION BY requests.request_id ORDER BY answered_at, attempt) = 1
