-- Active routes with the six fields an extraction run needs.
SELECT endpoint_url, api_domain, api_version_used, is_incremental, target_table, last_watermark_value
FROM feed_registry
WHERE is_active
