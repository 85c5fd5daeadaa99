WITH
-- include raw_documents, elements
SELECT object_id, pos, path, expected,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN kind = 'VARCHAR' THEN 'string'
            ELSE lower(kind) END AS found
FROM faults
