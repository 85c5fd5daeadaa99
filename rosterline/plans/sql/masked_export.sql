WITH
-- include people
, grouped AS (
    SELECT login_uuid, nat, gender, IF(dob_age BETWEEN 0 AND 120, dob_age // 10 * 10, NULL) AS band,
           count(*) OVER (PARTITION BY nat, gender, band) < 5 AS suppressed
    FROM latest
)
SELECT sha256('export-1:' || login_uuid) AS pseudonym, IF(suppressed, NULL, nat) AS nat,
       IF(suppressed, NULL, gender) AS gender, IF(suppressed, NULL, band) AS age_band, suppressed
FROM grouped
