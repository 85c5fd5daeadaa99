WITH
-- include people
SELECT run_date, run_date BETWEEN DATE '2025-06-08' AND DATE '2025-06-21' AS in_range,
       count(*) FILTER (timezone('UTC', landed_at)::DATE = run_date) AS rows_before,
       IF(in_range, count(*), rows_before) AS rows_after
FROM people
GROUP BY run_date
