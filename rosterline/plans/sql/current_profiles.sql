WITH
-- include people
SELECT login_uuid, record_id, sightings, first_seen, last_seen, gender, name_first AS first_name,
       name_last AS last_name, name_title AS title, email, login_username AS username, street_name,
       street_number::VARCHAR AS street_number, city, state, country, postcode, phone, cell
FROM latest JOIN (
    SELECT login_uuid, count(*) AS sightings, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
    FROM people GROUP BY ALL
) USING (login_uuid)
