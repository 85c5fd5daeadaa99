WITH
-- include people
SELECT login_uuid, nat, record_id, count(*) OVER (PARTITION BY nat) AS stratum_size,
       stratum_size / ceil(stratum_size / 10) AS weight
FROM latest
QUALIFY row_number() OVER (PARTITION BY nat ORDER BY sha256(login_uuid)) <= ceil(stratum_size / 10)
