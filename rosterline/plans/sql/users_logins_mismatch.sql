SELECT username, count(in_users) AS users_rows, count(*) - users_rows AS logins_rows,
       users_rows - logins_rows AS difference
FROM (SELECT username, true AS in_users FROM db_users UNION ALL SELECT username, NULL FROM db_logins)
GROUP BY username
HAVING difference <> 0
