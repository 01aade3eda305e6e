-- Per UTC day, endpoint and status: failure groups over distinct failing audit rows.
SELECT CAST(timezone('UTC', created_timestamp) AS DATE) AS day, endpoint_url, status,
  max(run_id) AS run_id, max(created_timestamp) AS created_timestamp, count(*) AS rows
FROM (SELECT DISTINCT * FROM audit_log)
WHERE starts_with(status, 'FAILED') OR starts_with(status, 'SKIPPED')
GROUP BY ALL
