WITH
-- include people
, asked AS (
    SELECT erasure_id, IF(contains(email, '@'), lower(trim(email, ' ')), NULL) AS address FROM erasure_requests
),
direct AS (SELECT erasure_id, record_id, login_uuid FROM asked JOIN people ON address = lower(trim(email, ' '))),
covered AS (
    FROM direct
    UNION
    SELECT erasure_id, record_id, login_uuid
    FROM (SELECT DISTINCT erasure_id, login_uuid FROM direct) JOIN people USING (login_uuid)
)
SELECT erasure_id, count(DISTINCT login_uuid) AS accounts, count(record_id) AS records_deleted,
       (SELECT count(*) FROM db_users WHERE lower(trim(email, ' ')) = address) AS users_deleted
FROM asked LEFT JOIN covered USING (erasure_id)
GROUP BY erasure_id, address
