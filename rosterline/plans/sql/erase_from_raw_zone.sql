WITH
-- include raw_documents, elements
, asked AS (SELECT lower(trim(email, ' ')) AS address FROM erasure_requests WHERE contains(email, '@')),
identified AS (
    SELECT object_id, item ->> '$.login.uuid' AS account, lower(trim(item ->> '$.email', ' ')) IN (FROM asked) AS direct
    FROM elements
),
covered AS (
    SELECT object_id, count(*) AS records FROM identified
    WHERE direct OR account IN (SELECT account FROM identified WHERE direct)
    GROUP BY object_id
),
strings AS (
    SELECT object_id, unnest(regexp_extract_all(document, '"(?:[^"\\]|\\.)*"'))::JSON ->> '$' AS text
    FROM documents ANTI JOIN envelopes USING (object_id)
),
doubtful AS (
    SELECT object_id FROM documents WHERE document::VARCHAR IS NULL
    UNION SELECT object_id FROM strings
    WHERE lower(trim(text, ' ')) IN (FROM asked) OR text IN (SELECT account FROM identified WHERE direct)
)
SELECT object_id, IF(object_id IN (FROM doubtful), NULL, coalesce(covered.records, 0))::INT AS records_removed,
       (len(items) - coalesce(covered.records, 0))::INT AS records_kept, object_id IN (FROM doubtful) AS under_review
FROM raw_objects LEFT JOIN envelopes USING (object_id) LEFT JOIN covered USING (object_id)
