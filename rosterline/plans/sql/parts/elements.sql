envelopes AS (
    SELECT object_id, json_extract(document, '$.results[*]') AS items
    FROM documents WHERE json_type(document, '$.results') = 'ARRAY'
),
elements AS (
    SELECT object_id, (generate_subscripts(items, 1) - 1)::INT AS pos, coalesce(unnest(items), 'null'::JSON) AS item
    FROM envelopes
),
checked_values AS (
    SELECT *, unnest(['$', 'name', 'location', 'location.street', 'location.coordinates', 'location.timezone',
                      'login', 'dob', 'registered', 'id', 'picture',
                      'location.street.number', 'dob.age', 'registered.age']) AS path
    FROM elements
),
faults AS (
    SELECT * FROM (
        SELECT object_id, pos, path, IF(path LIKE '%.number' OR path LIKE '%.age', 'int', 'object') AS expected,
               json_type(item, IF(path = '$', '$', '$.' || path)) AS kind,
               json_extract_string(item, IF(path = '$', '$', '$.' || path)) AS value
        FROM checked_values
    )
    WHERE CASE WHEN kind IS NULL THEN false
               WHEN kind = 'NULL' THEN path = '$'
               WHEN expected = 'object' THEN kind <> 'OBJECT'
               ELSE kind NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(value AS INT) IS NULL END
),
valid_objects AS (SELECT object_id, len(items) AS records FROM envelopes ANTI JOIN faults USING (object_id)),
records AS (SELECT * FROM elements SEMI JOIN valid_objects USING (object_id))
