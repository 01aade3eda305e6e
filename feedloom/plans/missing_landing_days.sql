-- Days of 2024-01-01..2025-12-31 without a landed file, per active daily feed that has files.
WITH files AS (
  SELECT regexp_extract(path, '^landing/[^/]+/([^/]+)/[^/]+$', 1) AS target_table,
    CAST(try_strptime(regexp_extract(path, '_([0-9]{8})\.csv$', 1), '%Y%m%d') AS DATE) AS day
  FROM landed_files
),
feeds AS (
  SELECT DISTINCT target_table FROM feed_registry
  WHERE is_active AND lower(trim(refresh_frequency)) = 'daily'
    AND target_table IN (SELECT target_table FROM files WHERE target_table <> '')
),
calendar AS (
  SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY) t(d)
),
missing AS (
  SELECT f.target_table, c.day FROM feeds f CROSS JOIN calendar c
  WHERE NOT EXISTS (SELECT 1 FROM files x WHERE x.target_table = f.target_table AND x.day = c.day)
)
SELECT f.target_table, count(m.day) AS missing_days, min(m.day) AS first_missing, max(m.day) AS last_missing
FROM feeds f LEFT JOIN missing m USING (target_table)
GROUP BY f.target_table
