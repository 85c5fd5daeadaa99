WITH
-- include attempts, request_yields
SELECT timezone('UTC', scheduled_at)::DATE AS run_date,
       IF(contains(url, '://'), lower(regexp_extract(url, '://([^/?]*)', 1)), NULL) AS host,
       sum(asked)::BIGINT AS asked,
       coalesce(sum(received - asked) FILTER (received > asked), 0)::BIGINT AS surplus,
       coalesce(sum(asked) FILTER (received IS NULL), 0)::BIGINT AS lost_to_failures,
       coalesce(sum(asked - received) FILTER (received < asked), 0)::BIGINT AS never_sent,
       coalesce(sum(received) FILTER (loadable = 0), 0)::BIGINT AS rejected,
       sum(loadable)::BIGINT AS loadable
FROM request_yields
GROUP BY 1, 2
