WITH
-- include people
SELECT record_id, fetched_at, gender, name_first AS first_name, name_last AS last_name, name_title AS title, email,
       login_username AS username
FROM people
