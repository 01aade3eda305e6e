-- Last successful UTC day per active route on or before 2025-12-31 and its age in days.
WITH last_ok AS (
  SELECT target_table, max(CAST(timezone('UTC', created_timestamp) AS DATE)) AS last_success_day
  FROM audit_log
  WHERE status = 'SUCCESS' AND CAST(timezone('UTC', created_timestamp) AS DATE) <= DATE '2025-12-31'
  GROUP BY target_table
)
SELECT r.target_table, r.api_domain, r.last_watermark_value, l.last_success_day,
  CAST(DATE '2025-12-31' - l.last_success_day AS INTEGER) AS days_stale
FROM feed_registry r LEFT JOIN last_ok l ON r.target_table = l.target_table
WHERE r.is_active
