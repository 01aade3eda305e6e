-- Change files with rows loaded more than 7 days after their snapshot date.
SELECT _source_file, count(*) AS rows,
  count(*) FILTER (WHERE lag > 7) AS late_rows,
  max(lag) FILTER (WHERE lag > 7) AS max_lag_days
FROM (
  SELECT _source_file, CAST(timezone('UTC', load_dts) AS DATE) - snapshot_date AS lag
  FROM deal_changes
  WHERE snapshot_date IS NOT NULL
)
GROUP BY _source_file
HAVING count(*) FILTER (WHERE lag > 7) > 0
