WITH
-- include attempts
SELECT to_timestamp((floor(epoch(answered_at) / 900) - quarters_back) * 900) AS window_start, count(*) AS attempts,
       count(*) FILTER (outcome <> 'landed') AS failures, failures >= 3 AND failures * 2 >= count(*) AS alert
FROM (SELECT answered_at, outcome, unnest([0, 1, 2, 3]) AS quarters_back FROM attempts)
GROUP BY 1
