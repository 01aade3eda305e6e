-- The registry after merging the seed: configuration from the seed, cursors kept, new routes inserted.
WITH seed AS (SELECT DISTINCT * FROM feed_seed)
SELECT coalesce(r.source_system, s.source_system) AS source_system,
  coalesce(r.api_name, s.api_name) AS api_name,
  CASE WHEN s.source_system IS NOT NULL THEN s.api_domain ELSE r.api_domain END AS api_domain,
  coalesce(r.endpoint_url, s.endpoint_url) AS endpoint_url,
  CASE WHEN s.source_system IS NOT NULL THEN s.api_version_used ELSE r.api_version_used END AS api_version_used,
  CASE WHEN s.source_system IS NOT NULL THEN s.is_incremental ELSE r.is_incremental END AS is_incremental,
  CASE WHEN s.source_system IS NOT NULL THEN s.refresh_frequency ELSE r.refresh_frequency END AS refresh_frequency,
  CASE WHEN s.source_system IS NOT NULL THEN s.primary_key_columns ELSE r.primary_key_columns END AS primary_key_columns,
  CASE WHEN r.source_system IS NOT NULL THEN r.last_watermark_value ELSE s.last_watermark_value END AS last_watermark_value,
  CASE WHEN s.source_system IS NOT NULL THEN s.target_table ELSE r.target_table END AS target_table,
  CASE WHEN s.source_system IS NOT NULL THEN s.is_active ELSE r.is_active END AS is_active
FROM feed_registry r FULL JOIN seed s
  ON r.source_system = s.source_system AND r.endpoint_url = s.endpoint_url AND r.api_name = s.api_name
