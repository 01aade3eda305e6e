WITH requests AS (
    SELECT b.batch_id, r.source_system, r.endpoint_url, r.api_name, r.target_table,
           CASE WHEN r.is_incremental AND r.last_watermark_value <> 0 THEN CAST(r.last_watermark_value AS VARCHAR) END AS date_param
    FROM feed_registry r CROSS JOIN (SELECT DISTINCT batch_id FROM feed_responses) b
    WHERE r.is_active AND r.endpoint_url <> '' AND r.api_domain <> '' AND r.target_table <> '' AND r.api_version_used <> 0
), answers AS (
    SELECT DISTINCT batch_id, endpoint_url, attempt, http_status, error_kind, error_text, body FROM feed_responses
), possible AS (
    SELECT q.*, k.attempt, a.http_status, CASE WHEN a.attempt IS NULL THEN 'timeout' ELSE a.error_kind END AS error_kind, a.error_text, a.body
    FROM requests q CROSS JOIN (VALUES (1), (2), (3)) k(attempt)
    LEFT JOIN answers a ON a.batch_id = q.batch_id AND a.endpoint_url = q.endpoint_url AND a.attempt = k.attempt
), ends AS (
    SELECT batch_id, source_system, endpoint_url, api_name, MIN(attempt) AS last_attempt
    FROM possible
    WHERE attempt = 3 OR NOT COALESCE(http_status IN (401, 429, 500, 502, 503, 504), error_kind = 'timeout', FALSE)
    GROUP BY ALL
)
SELECT p.* FROM possible p JOIN ends e USING (batch_id, source_system, endpoint_url, api_name) WHERE p.attempt <= e.last_attempt
