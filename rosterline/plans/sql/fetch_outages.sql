WITH
-- include attempts
, placed AS (
    SELECT host, answered_at, outcome <> 'landed' AS failed, row_number() OVER timeline AS place,
           lead(answered_at) OVER timeline AS next_at
    FROM attempts WHERE host IS NOT NULL
    WINDOW timeline AS (PARTITION BY host ORDER BY answered_at, request_id, attempt)
),
islands AS (SELECT *, place - row_number() OVER (PARTITION BY host ORDER BY place) AS island FROM placed WHERE failed)
SELECT host, row_number() OVER (PARTITION BY host ORDER BY island) AS outage_no, min(answered_at) AS started_at,
       max(answered_at) AS ended_at, count(*) AS failures, last(next_at ORDER BY place) AS recovered_at
FROM islands
GROUP BY host, island
HAVING count(*) >= 3
