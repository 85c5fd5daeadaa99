WITH
-- include raw_documents, elements
SELECT timezone('UTC', stored_at)::DATE AS batch_date, count(*) AS objects,
       count(*) FILTER (records IS NULL) AS invalid_objects,
       min(object_id) FILTER (records IS NULL) AS first_invalid_id,
       invalid_objects = 0 AS committed, IF(committed, sum(records), 0)::BIGINT AS users_rows,
       users_rows AS addresses_rows, users_rows AS logins_rows, users_rows AS contacts_rows
FROM raw_objects LEFT JOIN valid_objects USING (object_id)
GROUP BY 1
