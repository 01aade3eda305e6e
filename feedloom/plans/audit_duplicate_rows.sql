-- Audit rows written more than once verbatim.
SELECT api_domain, endpoint_url, target_table, watermark_used, status, error_message, run_id, created_timestamp,
  count(*) AS copies
FROM audit_log
GROUP BY ALL
HAVING count(*) > 1
