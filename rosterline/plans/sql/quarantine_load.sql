WITH
-- include raw_documents, elements
SELECT object_id, pos, 'loaded' AS destination, item ->> '$.email' AS email, item ->> '$.login.username' AS username
FROM elements ANTI JOIN faults USING (object_id, pos)
UNION ALL
SELECT DISTINCT object_id, pos, 'bad_record', NULL, NULL FROM faults
UNION ALL
SELECT object_id, -1, 'bad_object', NULL, NULL FROM raw_objects ANTI JOIN envelopes USING (object_id)
