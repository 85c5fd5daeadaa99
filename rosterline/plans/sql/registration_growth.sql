WITH
-- include people
SELECT nat, registered_date[:7] AS signup_month, count(*) AS registrations,
       (sum(registrations) OVER (PARTITION BY nat ORDER BY signup_month))::BIGINT AS running_total
FROM latest
WHERE regexp_full_match(registered_date[:7], '\d{4}-(0[1-9]|1[0-2])')
GROUP BY nat, signup_month
