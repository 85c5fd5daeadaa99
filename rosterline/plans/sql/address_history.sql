WITH
-- include people
, sightings AS (
    SELECT *, json_array(street_number, street_name, city, state, country, postcode)::VARCHAR AS address
    FROM people
    WHERE login_uuid IS NOT NULL
      AND coalesce(street_number::VARCHAR, street_name, city, state, country, postcode) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY login_uuid, fetched_at ORDER BY record_id DESC) = 1
),
moves AS (
    FROM sightings QUALIFY address IS DISTINCT FROM lag(address) OVER (PARTITION BY login_uuid ORDER BY fetched_at)
)
SELECT login_uuid, (row_number() OVER timeline)::INT AS version_no, street_number, street_name, city, state, country,
       postcode, fetched_at AS valid_from, lead(fetched_at) OVER timeline AS valid_to, valid_to IS NULL AS is_current
FROM moves
WINDOW timeline AS (PARTITION BY login_uuid ORDER BY fetched_at)
