WITH
-- include raw_documents, elements
, verdicts AS (
    SELECT object_id, pos,
           bool_and(CASE WHEN expected <> 'int' THEN false
                         WHEN kind = 'VARCHAR' THEN regexp_full_match(value, '[0-9]{1,9}')
                         ELSE kind = 'DOUBLE' AND coalesce(TRY_CAST(value AS DOUBLE) = TRY_CAST(value AS INT), false)
                    END) AS repaired
    FROM faults GROUP BY ALL
)
SELECT object_id, pos, repaired,
       IF(repaired, TRY_CAST(item ->> '$.location.street.number' AS INT), NULL) AS street_number,
       IF(repaired, TRY_CAST(item ->> '$.dob.age' AS INT), NULL) AS dob_age,
       IF(repaired, TRY_CAST(item ->> '$.registered.age' AS INT), NULL) AS registered_age
FROM verdicts JOIN elements USING (object_id, pos)
