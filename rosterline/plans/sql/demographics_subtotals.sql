WITH
-- include people
SELECT grouping(nat, gender, age_band)::INT AS rolled_up, nat, gender, age_band, count(*) AS accounts,
       avg(years) AS mean_age, quantile_cont(years, 0.5) AS median_age
FROM (
    SELECT nat, gender, IF(dob_age BETWEEN 0 AND 120, dob_age, NULL) AS years, years // 10 * 10 AS age_band FROM latest
)
GROUP BY CUBE (nat, gender, age_band)
HAVING count(*) > 0
