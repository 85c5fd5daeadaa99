WITH
-- include people
, judged AS (
    SELECT record_id, run_date,
           coalesce(login_uuid, '') = '' AS uuid_missing,
           len(string_split(email, '@')) IS DISTINCT FROM 2 AS email_malformed,
           concat(phone, cell) = '' AS no_number,
           coalesce(dob_age, -1) NOT BETWEEN 0 AND 120 AS age_range,
           shape IS NULL AS nat_unknown,
           shape IS NOT NULL AND (length(postcode) IS DISTINCT FROM length(shape) OR list_bool_or([
               CASE shape[i] WHEN '9' THEN postcode[i] NOT BETWEEN '0' AND '9'
                             WHEN 'A' THEN postcode[i] NOT BETWEEN 'A' AND 'Z' ELSE postcode[i] <> shape[i] END
               FOR i IN generate_series(1, length(shape))
           ])) AS postcode_shape
    FROM people LEFT JOIN (SELECT nat, postcode_shape AS shape FROM nat_codes) USING (nat)
)
SELECT run_date, rule_name, count(*) AS records, count(*) FILTER (broken) AS violations,
       min(record_id) FILTER (broken) AS first_record_id
FROM judged UNPIVOT (broken FOR rule_name IN (COLUMNS(* EXCLUDE (record_id, run_date))))
GROUP BY ALL
