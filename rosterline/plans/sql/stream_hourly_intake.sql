WITH
-- include people
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', fetched_at))) AS window_start,
       count(*) FILTER (delay <= 3600) AS on_time_records, count(*) FILTER (delay > 3600) AS late_records,
       floor(max(delay))::BIGINT AS max_delay_seconds
FROM (SELECT fetched_at, (epoch_us(landed_at) - epoch_us(fetched_at)) / 1e6 AS delay FROM people)
GROUP BY 1
