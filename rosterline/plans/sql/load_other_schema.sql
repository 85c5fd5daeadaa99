WITH parsed AS (SELECT event_id, event_type, TRY_CAST(props AS JSON) AS record FROM events)
SELECT event_id, event_type,
       CASE WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN false
            WHEN coalesce(json_type(record, '$.k'), 'NULL') = 'NULL' THEN true
            ELSE json_type(record, '$.k') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(record ->> '$.k' AS INT) IS NOT NULL
       END AS accepted,
       IF(accepted, TRY_CAST(record ->> '$.k' AS INT), NULL) AS prop_k
FROM parsed
