-- The first snapshot date after 2025-06-30.
SELECT min(snapshot_date) AS next_snapshot_date
FROM fund_snapshots
WHERE snapshot_date > DATE '2025-06-30'
HAVING min(snapshot_date) IS NOT NULL
