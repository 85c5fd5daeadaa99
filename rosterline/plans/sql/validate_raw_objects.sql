WITH
-- include raw_documents, elements
, bad AS (SELECT object_id, count(DISTINCT pos) AS misfits, min(pos) AS first_bad_pos FROM faults GROUP BY ALL)
SELECT object_id,
       CASE WHEN octet_length(payload) = 0 THEN 'empty'
            WHEN TRY(decode(payload)) IS NULL THEN 'not_utf8'
            WHEN document IS NULL THEN 'not_json'
            WHEN items IS NULL THEN 'no_results'
            WHEN misfits > 0 THEN 'bad_records'
            ELSE 'valid' END AS status,
       len(items)::INT AS records, IF(items IS NULL, NULL, coalesce(misfits, 0))::INT AS bad_records, first_bad_pos
FROM documents LEFT JOIN envelopes USING (object_id) LEFT JOIN bad USING (object_id)
