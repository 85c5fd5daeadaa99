WITH
-- include raw_documents, elements
SELECT object_id, first_value(object_id) OVER (PARTITION BY payload ORDER BY stored_at, object_id) AS original_id,
       CASE WHEN records IS NULL THEN 'rejected' WHEN object_id = original_id THEN 'loaded'
            ELSE 'skipped' END AS status,
       IF(status = 'loaded', records, 0) AS rows_loaded
FROM raw_objects LEFT JOIN valid_objects USING (object_id)
