SELECT street_name,
       CASE WHEN regexp_full_match(old, '-?[0-9]+\.0') THEN old[:-3] WHEN old <> 'nan' THEN old END AS street_number,
       city, state, country, postcode, street_number IS DISTINCT FROM old AS repaired
FROM (SELECT * RENAME (street_number AS old) FROM db_addresses)
