WITH
-- include raw_documents, elements
SELECT object_id, pos, item ->> '$.gender' AS gender, item ->> '$.name.title' AS name_title,
       item ->> '$.name.first' AS name_first, item ->> '$.name.last' AS name_last,
       TRY_CAST(item ->> '$.location.street.number' AS INT) AS street_number,
       item ->> '$.location.street.name' AS street_name, item ->> '$.location.city' AS city,
       item ->> '$.location.state' AS state, item ->> '$.location.country' AS country,
       item ->> '$.location.postcode' AS postcode, item ->> '$.location.coordinates.latitude' AS latitude,
       item ->> '$.location.coordinates.longitude' AS longitude,
       item ->> '$.location.timezone.offset' AS timezone_offset,
       item ->> '$.location.timezone.description' AS timezone_timezone_description, item ->> '$.email' AS email,
       item ->> '$.login.uuid' AS login_uuid, item ->> '$.login.username' AS login_username,
       item ->> '$.login.password' AS login_password, item ->> '$.login.salt' AS login_salt,
       item ->> '$.login.md5' AS login_md5, item ->> '$.login.sha1' AS login_sha1,
       item ->> '$.login.sha256' AS login_sha256, item ->> '$.dob.date' AS dob_date,
       TRY_CAST(item ->> '$.dob.age' AS INT) AS dob_age, item ->> '$.registered.date' AS registered_date,
       TRY_CAST(item ->> '$.registered.age' AS INT) AS registered_age, item ->> '$.phone' AS phone,
       item ->> '$.cell' AS cell, item ->> '$.id.name' AS id_name, item ->> '$.id.value' AS id_value,
       item ->> '$.picture.large' AS picture_large, item ->> '$.picture.medium' AS picture_medium,
       item ->> '$.picture.thumbnail' AS picture_thumbnail, item ->> '$.nat' AS nat
FROM records
