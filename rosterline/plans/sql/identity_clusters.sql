WITH RECURSIVE
-- include people, clusters
SELECT record_id, cluster_id, count(*) OVER cluster AS cluster_records,
       count(DISTINCT login_uuid) OVER cluster AS cluster_accounts
FROM clustered
WINDOW cluster AS (PARTITION BY cluster_id)
