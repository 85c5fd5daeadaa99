WITH
-- include attempts, request_yields
, short AS (
    SELECT *, (asked - loadable)::INT AS missing,
           list_filter(pairs, lambda pair: split_part(pair, '=', 1) NOT IN ('', 'results')) AS others
    FROM request_yields WHERE loadable < asked
)
SELECT -1 - ('0x' || left(md5(request_id::VARCHAR), 15))::BIGINT AS request_id,
       regexp_extract(url, '^[^?#]*') || '?' || array_to_string(others || ['results=' || missing], '&') AS url,
       scheduled_at + INTERVAL 24 HOURS AS scheduled_at, short.request_id AS makes_up_for, missing
FROM short
