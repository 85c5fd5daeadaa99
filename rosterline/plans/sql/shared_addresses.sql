WITH
-- include people
SELECT country, postcode, street_name, street_number, count(*) AS accounts,
       count(DISTINCT nullif(name_last, '')) AS surnames, min(login_uuid) AS first_uuid
FROM (
    SELECT login_uuid, street_number, lower(trim(COLUMNS(['country', 'postcode', 'street_name', 'name_last']), ' '))
    FROM latest
)
WHERE country <> '' AND postcode <> '' AND street_name <> '' AND street_number IS NOT NULL
GROUP BY ALL
HAVING accounts >= 2
