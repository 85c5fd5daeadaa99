WITH
-- include people
SELECT * EXCLUDE (batch_id, pos, fetched_at, landed_at, run_date) FROM deliveries
