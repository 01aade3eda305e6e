-- What the seed merge would insert, and which configuration values of known routes it would change.
WITH seed AS (SELECT DISTINCT * FROM feed_seed)
SELECT s.source_system, s.endpoint_url, s.api_name, 'insert' AS change,
  CAST(NULL AS VARCHAR) AS column_name, CAST(NULL AS VARCHAR) AS old_value, CAST(NULL AS VARCHAR) AS new_value
FROM seed s
WHERE NOT EXISTS (SELECT 1 FROM feed_registry r WHERE r.source_system = s.source_system AND r.endpoint_url = s.endpoint_url AND r.api_name = s.api_name)
UNION ALL
SELECT s.source_system, s.endpoint_url, s.api_name, 'update', 'api_domain', CAST(r.api_domain AS VARCHAR), CAST(s.api_domain AS VARCHAR)
FROM seed s JOIN feed_registry r USING (source_system, endpoint_url, api_name)
WHERE r.api_domain IS DISTINCT FROM s.api_domain
UNION ALL
SELECT s.source_system, s.endpoint_url, s.api_name, 'update', 'api_version_used', CAST(r.api_version_used AS VARCHAR), CAST(s.api_version_used AS VARCHAR)
FROM seed s JOIN feed_registry r USING (source_system, endpoint_url, api_name)
WHERE r.api_version_used IS DISTINCT FROM s.api_version_used
UNION ALL
SELECT s.source_system, s.endpoint_url, s.api_name, 'update', 'is_incremental', lower(CAST(r.is_incremental AS VARCHAR)), lower(CAST(s.is_incremental AS VARCHAR))
FROM seed s JOIN feed_registry r USING (source_system, endpoint_url, api_name)
WHERE r.is_incremental IS DISTINCT FROM s.is_incremental
UNION ALL
SELECT s.source_system, s.endpoint_url, s.api_name, 'update', 'refresh_frequency', CAST(r.refresh_frequency AS VARCHAR), CAST(s.refresh_frequency AS VARCHAR)
FROM seed s JOIN feed_registry r USING (source_system, endpoint_url, api_name)
WHERE r.refresh_frequency IS DISTINCT FROM s.refresh_frequency
UNION ALL
SELECT s.source_system, s.endpoint_url, s.api_name, 'update', 'primary_key_columns', CAST(r.primary_key_columns AS VARCHAR), CAST(s.primary_key_columns AS VARCHAR)
FROM seed s JOIN feed_registry r USING (source_system, endpoint_url, api_name)
WHERE r.primary_key_columns IS DISTINCT FROM s.primary_key_columns
UNION ALL
SELECT s.source_system, s.endpoint_url, s.api_name, 'update', 'target_table', CAST(r.target_table AS VARCHAR), CAST(s.target_table AS VARCHAR)
FROM seed s JOIN feed_registry r USING (source_system, endpoint_url, api_name)
WHERE r.target_table IS DISTINCT FROM s.target_table
UNION ALL
SELECT s.source_system, s.endpoint_url, s.api_name, 'update', 'is_active', lower(CAST(r.is_active AS VARCHAR)), lower(CAST(s.is_active AS VARCHAR))
FROM seed s JOIN feed_registry r USING (source_system, endpoint_url, api_name)
WHERE r.is_active IS DISTINCT FROM s.is_active
