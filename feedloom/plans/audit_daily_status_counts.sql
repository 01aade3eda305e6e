-- Distinct audit rows and endpoints per UTC day and status.
SELECT CAST(timezone('UTC', created_timestamp) AS DATE) AS day, status, count(*) AS rows, count(DISTINCT endpoint_url) AS endpoints
FROM (SELECT DISTINCT * FROM audit_log)
GROUP BY ALL
