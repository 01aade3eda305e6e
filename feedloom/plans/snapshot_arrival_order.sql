-- Snapshot dates that arrived after a later-dated snapshot.
WITH arrivals AS (
  SELECT snapshot_date, min(load_dts) AS arrived_at FROM fund_snapshots WHERE snapshot_date IS NOT NULL GROUP BY 1
)
SELECT a.snapshot_date, a.arrived_at, count(*) AS newer_first
FROM arrivals a JOIN arrivals b ON b.snapshot_date > a.snapshot_date AND b.arrived_at < a.arrived_at
GROUP BY a.snapshot_date, a.arrived_at
