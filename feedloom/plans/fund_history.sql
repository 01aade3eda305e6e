-- Fund history replayed from full extracts, as plain SQL over fund_snapshots.
WITH dates AS (
  SELECT DISTINCT snapshot_date AS d FROM fund_snapshots WHERE snapshot_date IS NOT NULL
),
idx AS (
  SELECT d, row_number() OVER (ORDER BY d) AS i, lead(d) OVER (ORDER BY d) AS nxt FROM dates
),
prepared AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY fund_id, snapshot_date
      ORDER BY load_dts DESC, _source_file DESC, fund_name DESC NULLS LAST, manager_id DESC NULLS LAST, vintage DESC NULLS LAST, fund_size_usd_mn DESC NULLS LAST, status DESC NULLS LAST, strategy DESC NULLS LAST, domicile DESC NULLS LAST
    ) AS rn
    FROM fund_snapshots
    WHERE fund_id IS NOT NULL AND snapshot_date IS NOT NULL
  ) WHERE rn = 1
),
indexed AS (
  SELECT p.*, idx.i FROM prepared p JOIN idx ON p.snapshot_date = idx.d
),
marked AS (
  SELECT *,
    CASE WHEN lag(i) OVER w IS NULL OR lag(i) OVER w <> i - 1 OR NOT (
        fund_name IS NOT DISTINCT FROM lag(fund_name) OVER w
        AND manager_id IS NOT DISTINCT FROM lag(manager_id) OVER w
        AND vintage IS NOT DISTINCT FROM lag(vintage) OVER w
        AND fund_size_usd_mn IS NOT DISTINCT FROM lag(fund_size_usd_mn) OVER w
        AND status IS NOT DISTINCT FROM lag(status) OVER w
        AND strategy IS NOT DISTINCT FROM lag(strategy) OVER w
        AND domicile IS NOT DISTINCT FROM lag(domicile) OVER w)
      THEN 1 ELSE 0 END AS starts
  FROM indexed
  WINDOW w AS (PARTITION BY fund_id ORDER BY i)
),
grouped AS (
  SELECT *, sum(starts) OVER (PARTITION BY fund_id ORDER BY i ROWS UNBOUNDED PRECEDING) AS g FROM marked
),
islands AS (
  SELECT fund_id, g, min(i) AS si, max(i) AS ei FROM grouped GROUP BY fund_id, g
)
SELECT r.fund_id, r.fund_name, r.manager_id, r.vintage, r.fund_size_usd_mn, r.status, r.strategy, r.domicile, r.snapshot_date AS __START_AT, e.nxt AS __END_AT
FROM islands s
JOIN indexed r ON r.fund_id = s.fund_id AND r.i = s.si
JOIN idx e ON e.i = s.ei
