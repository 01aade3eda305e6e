-- Registry rows breaking the control table's rules, one row per rule broken.
WITH r AS (
  SELECT *, count(*) OVER (PARTITION BY source_system, endpoint_url) AS same_url FROM feed_registry
)
SELECT source_system, endpoint_url, api_name, 'missing_required' AS problem FROM r
WHERE source_system IS NULL OR source_system = '' OR api_name IS NULL OR api_name = ''
   OR api_domain IS NULL OR api_domain = '' OR endpoint_url IS NULL OR endpoint_url = ''
UNION ALL
SELECT source_system, endpoint_url, api_name, 'shared_url' FROM r WHERE same_url > 1
UNION ALL
SELECT source_system, endpoint_url, api_name, 'no_key_list' FROM r
WHERE is_active AND (primary_key_columns IS NULL OR regexp_full_match(primary_key_columns, '\s*'))
UNION ALL
SELECT source_system, endpoint_url, api_name, 'bad_cursor' FROM r
WHERE last_watermark_value IS NOT NULL AND NOT (
  regexp_full_match(CAST(last_watermark_value AS VARCHAR), '[0-9]{8}')
  AND try_strptime(CAST(last_watermark_value AS VARCHAR), '%Y%m%d') IS NOT NULL)
UNION ALL
SELECT source_system, endpoint_url, api_name, 'no_active_flag' FROM r WHERE is_active IS NULL
