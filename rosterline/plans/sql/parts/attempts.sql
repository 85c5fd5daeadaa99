attempts AS (
    SELECT answers.*, url,
           CASE WHEN contains(url, '://') THEN lower(regexp_extract(url, '://([^/?]*)', 1)) END AS host,
           CASE WHEN wait_ms > 10000 THEN 'timeout'
                WHEN http_status IS NULL THEN 'connection_error'
                WHEN http_status BETWEEN 400 AND 599 THEN 'http_error'
                WHEN coalesce(json_type(TRY_CAST(body AS JSON)), 'NULL') = 'NULL' THEN 'no_payload'
                ELSE 'landed' END AS outcome
    FROM (SELECT DISTINCT * FROM api_responses) AS answers LEFT JOIN api_requests USING (request_id)
)
