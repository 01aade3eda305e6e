-- The daily alert for 2025-06-30.
WITH groups AS (
  SELECT endpoint_url, status
  FROM audit_log
  WHERE (starts_with(status, 'FAILED') OR starts_with(status, 'SKIPPED'))
    AND CAST(timezone('UTC', created_timestamp) AS DATE) = DATE '2025-06-30'
  GROUP BY ALL
)
SELECT DATE '2025-06-30' AS day, count(*) AS total_failed_count,
  CASE WHEN count(*) >= 1 THEN 'TRIGGERED' ELSE 'OK' END AS state
FROM groups
