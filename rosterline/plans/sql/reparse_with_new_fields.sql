WITH
-- include raw_documents, elements
SELECT object_id, pos, item ->> '$.login.username' AS login_username,
       IF(json_type(item, '$.location.district') = 'VARCHAR', item ->> '$.location.district', NULL) AS district,
       IF(json_type(item, '$.consent.mail') = 'BOOLEAN', (item ->> '$.consent.mail') = 'true', NULL) AS consent_mail,
       IF(json_type(item, '$.consent.channels') = 'ARRAY', json_array_length(item, '$.consent.channels')::INT, NULL)
           AS consent_channels
FROM records
