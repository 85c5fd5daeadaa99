WITH
-- include people
, counts AS (
    SELECT run_date, feature, value, count(*) AS seen
    FROM (SELECT run_date, nat, gender, (cell IS NOT NULL)::VARCHAR AS has_cell FROM people)
        UNPIVOT INCLUDE NULLS (value FOR feature IN (nat, gender, has_cell))
    GROUP BY ALL
),
sides AS (
    SELECT dates.run_date, feature, value, sum(IF(counts.run_date = dates.run_date, seen, 0)) AS today,
           sum(IF(counts.run_date < dates.run_date, seen, 0)) AS earlier
    FROM (SELECT DISTINCT run_date FROM people) AS dates JOIN counts ON counts.run_date <= dates.run_date
    GROUP BY ALL
),
gaps AS (
    SELECT *, abs(today / sum(today) OVER mix - earlier / nullif(sum(earlier) OVER mix, 0)) AS gap
    FROM sides WINDOW mix AS (PARTITION BY run_date, feature)
)
SELECT run_date, feature, sum(today)::BIGINT AS records, sum(gap) / 2 AS distance FROM gaps GROUP BY ALL
