WITH
-- include people
, trimmed AS (
    SELECT record_id, trim(dob_date, ' ') AS born, trim(registered_date, ' ') AS since, trim(latitude, ' ') AS north,
           trim(longitude, ' ') AS east, trim(timezone_offset, ' ') AS zone,
           '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?Z' AS time_form, '[+-]?\d+(\.\d+)?' AS decimal_form
    FROM people
)
SELECT record_id,
       IF(regexp_full_match(born, time_form) AND born >= '0001', timezone('UTC', TRY_CAST(born AS TIMESTAMP)), NULL)
           AS born_at,
       IF(regexp_full_match(since, time_form) AND since >= '0001', timezone('UTC', TRY_CAST(since AS TIMESTAMP)), NULL)
           AS registered_at,
       IF(regexp_full_match(north, decimal_form) AND abs(TRY_CAST(north AS DOUBLE)) <= 90, north::DOUBLE, NULL)
           AS latitude,
       IF(regexp_full_match(east, decimal_form) AND abs(TRY_CAST(east AS DOUBLE)) <= 180, east::DOUBLE, NULL)
           AS longitude,
       CASE WHEN regexp_full_match(zone, '[+-]?(\d|0\d|1[0-4]):[0-5]\d')
            THEN IF(zone[1] = '-', -1, 1) * (abs(split_part(zone, ':', 1)::INT) * 60 + zone[-2:]::INT)
       END AS utc_offset_minutes,
       (list_count([born, since, north, east, zone]) - list_count([born_at, registered_at])
           - list_count([latitude, longitude, utc_offset_minutes]))::INT AS failed_casts
FROM trimmed
