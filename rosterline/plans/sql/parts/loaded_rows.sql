loaded AS (
    SELECT object_id, pos, item ->> '$.gender' AS gender, item ->> '$.name.first' AS first_name,
           item ->> '$.name.last' AS last_name, item ->> '$.name.title' AS title, item ->> '$.email' AS email,
           item ->> '$.login.username' AS username, item ->> '$.location.street.name' AS street_name,
           item ->> '$.location.street.number' AS street_number, item ->> '$.location.city' AS city,
           item ->> '$.location.state' AS state, item ->> '$.location.country' AS country,
           item ->> '$.location.postcode' AS postcode, item ->> '$.phone' AS phone, item ->> '$.cell' AS cell
    FROM records
)
