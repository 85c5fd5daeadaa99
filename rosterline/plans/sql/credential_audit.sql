WITH
-- include people
SELECT login_uuid, lower(login_md5) = md5(login_password || login_salt) AS md5_ok,
       lower(login_sha1) = sha1(login_password || login_salt) AS sha1_ok,
       lower(login_sha256) = sha256(login_password || login_salt) AS sha256_ok,
       IF(login_password IS NULL, NULL, count(*) OVER (PARTITION BY login_password) - 1) AS password_shared_with
FROM latest
