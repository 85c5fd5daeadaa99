WITH
-- include people
, dialled AS (
    SELECT record_id, lower(trim(email, ' ')) AS address,
           [CASE WHEN bare LIKE '00%' THEN '+' || bare[3:] WHEN bare LIKE '0%' THEN '+' || dial_code || bare[2:]
                 ELSE bare END
            FOR bare IN [regexp_replace(number, '[ ().-]', '', 'g') FOR number IN [phone, cell]]] AS numbers
    FROM people LEFT JOIN nat_codes ON nat_codes.nat = upper(people.nat)
)
SELECT record_id, IF(regexp_full_match(address, '[^@ ]+@[^@ ]+'), address, NULL) AS email,
       IF(regexp_full_match(numbers[1], '\+[1-9]\d{7,14}'), numbers[1], NULL) AS phone,
       IF(regexp_full_match(numbers[2], '\+[1-9]\d{7,14}'), numbers[2], NULL) AS cell
FROM dialled
