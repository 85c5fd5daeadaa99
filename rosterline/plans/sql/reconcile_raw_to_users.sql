WITH
-- include raw_documents, elements, loaded_rows
SELECT gender, first_name, last_name, title, email, username,
       count(object_id) AS raw_count, count(*) - raw_count AS table_count,
       CASE WHEN table_count = 0 THEN 'not_loaded' WHEN raw_count = 0 THEN 'no_source'
            ELSE 'count_differs' END AS verdict
FROM (FROM loaded UNION ALL BY NAME FROM db_users)
GROUP BY gender, first_name, last_name, title, email, username
HAVING raw_count <> table_count
