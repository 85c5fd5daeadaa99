identifiers AS (
    SELECT record_id, 'account ' || login_uuid AS identifier FROM people WHERE login_uuid IS NOT NULL
    UNION ALL
    SELECT record_id, 'email ' || lower(trim(email, ' ')) FROM people WHERE contains(email, '@')
    UNION ALL
    SELECT record_id, 'cell ' || digits
    FROM (SELECT record_id, regexp_replace(cell, '[^0-9]', '', 'g') AS digits FROM people)
    WHERE length(digits) >= 7 AND regexp_matches(digits, '[1-9]')
),
spokes AS (SELECT record_id AS a, min(record_id) OVER (PARTITION BY identifier) AS b FROM identifiers),
links AS MATERIALIZED (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
reached (origin, record_id) AS (
    SELECT record_id, record_id FROM people WHERE record_id NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT origin, b FROM reached JOIN links ON a = record_id
),
clustered AS (
    SELECT * FROM people JOIN (SELECT record_id, min(origin) AS cluster_id FROM reached GROUP BY ALL) USING (record_id)
)
