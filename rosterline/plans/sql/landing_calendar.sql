WITH landed AS (
    SELECT timezone('UTC', stored_at)::DATE AS stored_date, count(*) AS stored, sum(octet_length(payload)) AS bytes
    FROM raw_objects GROUP BY ALL
),
dates AS (
    SELECT unnest(generate_series(min(stored_date), max(stored_date), INTERVAL 1 DAY))::DATE AS stored_date FROM landed
)
SELECT stored_date, coalesce(stored, 0) AS objects, coalesce(bytes, 0)::BIGINT AS total_bytes, stored IS NULL AS missed,
       (stored_date - max(landed.stored_date) OVER (ORDER BY stored_date))::INT AS days_since_landing,
       avg(coalesce(stored, 0)) OVER (ORDER BY stored_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS week_mean
FROM dates LEFT JOIN landed USING (stored_date)
