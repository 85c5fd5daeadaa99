documents AS (
    SELECT request_id AS object_id, TRY_CAST(arg_min(body, attempt) AS JSON) AS document
    FROM attempts WHERE outcome = 'landed' GROUP BY request_id
),
-- include elements
, request_yields AS (
    SELECT request_id, url, scheduled_at, string_split(regexp_extract(url, '^[^?#]*\?([^#]*)', 1), '&') AS pairs,
           list_filter(pairs, lambda pair: regexp_full_match(pair, 'results=\d{1,9}'))[1][9:]::INT AS asked,
           IF(documents.object_id IS NULL, NULL, coalesce(len(items), 0)) AS received,
           coalesce(valid_objects.records, 0) AS loadable
    FROM api_requests
    LEFT JOIN documents ON documents.object_id = request_id
    LEFT JOIN envelopes ON envelopes.object_id = request_id
    LEFT JOIN valid_objects ON valid_objects.object_id = request_id
    WHERE asked IS NOT NULL
)
