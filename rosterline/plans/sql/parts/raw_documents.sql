documents AS (SELECT *, TRY_CAST(TRY(decode(payload)) AS JSON) AS document FROM raw_objects)
