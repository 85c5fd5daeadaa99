WITH
-- include people
SELECT run_date, count(*) AS records, count(*) - count(login_uuid) AS anonymous_records,
       count(DISTINCT login_uuid) FILTER (run_date = first_date) AS new_accounts,
       count(DISTINCT login_uuid) FILTER (run_date > first_date) AS returning_accounts,
       (sum(new_accounts) OVER (ORDER BY run_date))::BIGINT AS total_accounts
FROM (SELECT *, min(run_date) OVER (PARTITION BY login_uuid) AS first_date FROM people)
GROUP BY run_date
