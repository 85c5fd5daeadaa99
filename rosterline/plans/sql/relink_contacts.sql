WITH
-- include people
, numbered AS (SELECT *, row_number() OVER () AS contact FROM db_contacts)
SELECT numbered.phone, numbered.cell, count(DISTINCT people.login_uuid) AS candidates,
       IF(candidates = 1, min(people.login_uuid), NULL) AS login_uuid
FROM numbered
LEFT JOIN (SELECT DISTINCT phone, cell, login_uuid FROM people WHERE coalesce(phone, cell) IS NOT NULL) AS people
    ON people.phone IS NOT DISTINCT FROM numbered.phone AND people.cell IS NOT DISTINCT FROM numbered.cell
GROUP BY contact, numbered.phone, numbered.cell
