WITH places AS (SELECT lower(trim(COLUMNS(['country', 'city']), ' ')) FROM (SELECT DISTINCT * FROM db_addresses))
SELECT country, (row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, city))::INT AS city_rank, city,
       count(*) AS addresses, count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM places
WHERE country <> '' AND city <> ''
GROUP BY country, city
QUALIFY city_rank <= 5
