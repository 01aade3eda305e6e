-- Failed and skipped feeds of 2025-06-30 (UTC) by endpoint and status, with the group count.
WITH groups AS (
  SELECT endpoint_url, status, max(run_id) AS run_id, max(created_timestamp) AS created_timestamp
  FROM audit_log
  WHERE (starts_with(status, 'FAILED') OR starts_with(status, 'SKIPPED'))
    AND CAST(timezone('UTC', created_timestamp) AS DATE) = DATE '2025-06-30'
  GROUP BY ALL
)
SELECT *, count(*) OVER () AS total_failed_count FROM groups
