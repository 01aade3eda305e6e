-- Audit rows appended for runs not yet logged under the same run id and target table.
WITH requests AS (
  WITH runs0 AS (
    SELECT run_id, min(feed_json) AS feed_json FROM fetch_attempts GROUP BY run_id
  ),
  parsed AS (
    SELECT run_id,
      json_extract_string(feed_json, '$.endpoint_url') AS v_endpoint_url, json_type(feed_json, '$.endpoint_url') AS t_endpoint_url,
      json_extract_string(feed_json, '$.api_domain') AS v_api_domain, json_type(feed_json, '$.api_domain') AS t_api_domain,
      json_extract_string(feed_json, '$.target_table') AS v_target_table, json_type(feed_json, '$.target_table') AS t_target_table,
      json_extract_string(feed_json, '$.api_version_used') AS v_api_version_used, json_type(feed_json, '$.api_version_used') AS t_api_version_used,
      json_extract_string(feed_json, '$.is_incremental') AS v_is_incremental, json_type(feed_json, '$.is_incremental') AS t_is_incremental,
      json_extract_string(feed_json, '$.last_watermark_value') AS v_last_watermark_value, json_type(feed_json, '$.last_watermark_value') AS t_last_watermark_value
    FROM runs0
  ),
  flagged AS (
    SELECT *,
      (v_endpoint_url IS NULL OR (t_endpoint_url = 'VARCHAR' AND v_endpoint_url = '') OR (t_endpoint_url IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(v_endpoint_url AS DOUBLE) = 0) OR (t_endpoint_url = 'BOOLEAN' AND v_endpoint_url = 'false')) AS m_endpoint_url,
      (v_api_domain IS NULL OR (t_api_domain = 'VARCHAR' AND v_api_domain = '') OR (t_api_domain IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(v_api_domain AS DOUBLE) = 0) OR (t_api_domain = 'BOOLEAN' AND v_api_domain = 'false')) AS m_api_domain,
      (v_target_table IS NULL OR (t_target_table = 'VARCHAR' AND v_target_table = '') OR (t_target_table IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(v_target_table AS DOUBLE) = 0) OR (t_target_table = 'BOOLEAN' AND v_target_table = 'false')) AS m_target_table,
      (v_api_version_used IS NULL OR (t_api_version_used = 'VARCHAR' AND v_api_version_used = '') OR (t_api_version_used IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(v_api_version_used AS DOUBLE) = 0) OR (t_api_version_used = 'BOOLEAN' AND v_api_version_used = 'false')) AS m_api_version_used,
      coalesce(t_is_incremental = 'BOOLEAN' AND v_is_incremental = 'true', false) AS inc,
      TRY_CAST(v_last_watermark_value AS INTEGER) AS cursor
    FROM parsed
  )
  SELECT run_id, v_endpoint_url AS endpoint_url, v_api_domain AS api_domain, v_target_table AS target_table,
    TRY_CAST(v_api_version_used AS INTEGER) AS api_version_used,
    inc AS is_incremental,
    cursor AS last_watermark_value,
    CASE WHEN inc AND cursor IS NOT NULL AND cursor <> 0 THEN CAST(cursor AS VARCHAR) END AS date_param,
    CASE WHEN m_endpoint_url OR m_api_domain OR m_target_table OR m_api_version_used THEN 'SKIPPED' ELSE 'READY' END AS status,
    CASE WHEN m_endpoint_url OR m_api_domain OR m_target_table OR m_api_version_used THEN 'Missing required fields: ' || concat_ws(', ', CASE WHEN m_endpoint_url THEN 'endpoint_url' END, CASE WHEN m_api_domain THEN 'api_domain' END, CASE WHEN m_target_table THEN 'target_table' END, CASE WHEN m_api_version_used THEN 'api_version_used' END) END AS message
  FROM flagged
),
attempts AS (SELECT DISTINCT * FROM fetch_attempts),
classified AS (
  SELECT run_id, attempt, error_text,
    CASE
      WHEN http_status = 200 THEN 'SUCCESS'
      WHEN http_status = 403 THEN 'SKIPPED_403'
      WHEN http_status IN (401, 429, 500, 502, 503, 504) THEN CASE WHEN attempt >= 3 THEN 'FAILED_RETRIES_EXHAUSTED' END
      WHEN http_status IS NOT NULL THEN 'FAILED_' || CAST(http_status AS VARCHAR)
      WHEN error_kind = 'timeout' THEN CASE WHEN attempt >= 3 THEN 'FAILED_TIMEOUT' END
      WHEN error_kind = 'exception' THEN 'FAILED_EXCEPTION'
    END AS st
  FROM attempts WHERE attempt IS NOT NULL
),
decider AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY attempt) AS rn FROM classified WHERE st IS NOT NULL
  ) WHERE rn = 1
),
runs AS (
  SELECT run_id, min(run_started_at) AS started, min(target_table) AS target_table, bool_or(attempt IS NULL) AS unsent
  FROM attempts GROUP BY run_id
),
outcomes AS (
  SELECT r.run_id, r.target_table, q.api_domain, q.endpoint_url,
    CASE WHEN r.unsent THEN 'SKIPPED' ELSE d.st END AS status,
    CASE WHEN r.unsent THEN q.message
         WHEN d.st IS NULL OR d.st = 'SUCCESS' THEN NULL
         ELSE d.st || ': ' || substr(d.error_text, 1, 500) END AS error_message,
    q.date_param AS watermark_used,
    CASE WHEN NOT r.unsent AND d.st = 'SUCCESS' AND q.is_incremental
         THEN CAST(strftime(timezone('UTC', r.started), '%Y%m%d') AS INTEGER) END AS next_watermark_value,
    r.started AS created_timestamp
  FROM runs r LEFT JOIN requests q USING (run_id) LEFT JOIN decider d USING (run_id)
)
SELECT coalesce(api_domain, '') AS api_domain, coalesce(endpoint_url, '') AS endpoint_url,
  coalesce(target_table, '') AS target_table, watermark_used, status, error_message, run_id, created_timestamp
FROM outcomes o
WHERE status IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM audit_log a WHERE a.run_id = o.run_id AND a.target_table = coalesce(o.target_table, ''))
