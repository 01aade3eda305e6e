-- Feeds per load stage for all domains: bronze, change feeds and snapshot feeds with parsed key lists.
WITH active AS (
  SELECT *, list_filter(
      list_transform(string_split(primary_key_columns, ','), lambda k: regexp_replace(k, '^\s+|\s+$', '', 'g')),
      lambda k: k <> '') AS keys
  FROM feed_registry WHERE is_active
)
SELECT 'bronze' AS mode, api_domain, target_table, CAST(NULL AS VARCHAR[]) AS key_columns FROM active
UNION ALL
SELECT 'changes', api_domain, target_table, keys FROM active WHERE is_incremental AND primary_key_columns IS NOT NULL
UNION ALL
SELECT 'snapshots', api_domain, target_table, keys FROM active WHERE NOT is_incremental AND primary_key_columns IS NOT NULL
