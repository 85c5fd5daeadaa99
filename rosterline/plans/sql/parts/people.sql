deliveries AS (
    SELECT record_id, batch_id, pos, fetched_at, landed_at, timezone('UTC', fetched_at)::DATE AS run_date,
           gender, name.title AS name_title, name.first AS name_first, name.last AS name_last,
           location.street.number AS street_number, location.street.name AS street_name,
           location.city AS city, location.state AS state, location.country AS country, location.postcode AS postcode,
           location.coordinates.latitude AS latitude, location.coordinates.longitude AS longitude,
           location.timezone."offset" AS timezone_offset,
           location.timezone.description AS timezone_timezone_description,
           email, login.uuid AS login_uuid, login.username AS login_username, login.password AS login_password,
           login.salt AS login_salt, login.md5 AS login_md5, login.sha1 AS login_sha1, login.sha256 AS login_sha256,
           dob.date AS dob_date, dob.age AS dob_age, registered.date AS registered_date,
           registered.age AS registered_age, phone, cell, id.name AS id_name, id.value AS id_value,
           picture.large AS picture_large, picture.medium AS picture_medium, picture.thumbnail AS picture_thumbnail,
           nat
    FROM person_records
),
people AS (SELECT DISTINCT * FROM deliveries),
latest AS (
    SELECT * FROM people WHERE login_uuid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY login_uuid ORDER BY fetched_at DESC, record_id DESC) = 1
)
