-- Funds present, inserted, updated and deleted at every snapshot date against the previous one.
WITH dates AS (
  SELECT DISTINCT snapshot_date AS d FROM fund_snapshots WHERE snapshot_date IS NOT NULL
),
idx AS (SELECT d, row_number() OVER (ORDER BY d) AS i FROM dates),
prepared AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY fund_id, snapshot_date ORDER BY load_dts DESC, _source_file DESC, fund_name DESC NULLS LAST, manager_id DESC NULLS LAST, vintage DESC NULLS LAST, fund_size_usd_mn DESC NULLS LAST, status DESC NULLS LAST, strategy DESC NULLS LAST, domicile DESC NULLS LAST
    ) AS rn
    FROM fund_snapshots WHERE fund_id IS NOT NULL AND snapshot_date IS NOT NULL
  ) WHERE rn = 1
),
indexed AS (SELECT p.*, idx.i FROM prepared p JOIN idx ON p.snapshot_date = idx.d),
paired AS (
  SELECT n.i, n.fund_id, o.fund_id AS old_id,
    CASE WHEN o.fund_id IS NOT NULL AND NOT (o.fund_name IS NOT DISTINCT FROM n.fund_name AND o.manager_id IS NOT DISTINCT FROM n.manager_id AND o.vintage IS NOT DISTINCT FROM n.vintage AND o.fund_size_usd_mn IS NOT DISTINCT FROM n.fund_size_usd_mn AND o.status IS NOT DISTINCT FROM n.status AND o.strategy IS NOT DISTINCT FROM n.strategy AND o.domicile IS NOT DISTINCT FROM n.domicile) THEN 1 ELSE 0 END AS upd
  FROM indexed n LEFT JOIN indexed o ON o.fund_id = n.fund_id AND o.i = n.i - 1
),
gone AS (
  SELECT o.i + 1 AS i, count(*) AS deleted
  FROM indexed o LEFT JOIN indexed n ON n.fund_id = o.fund_id AND n.i = o.i + 1
  WHERE n.fund_id IS NULL
  GROUP BY 1
),
counts AS (
  SELECT i, count(*) AS present, count(*) FILTER (WHERE old_id IS NULL) AS inserted, sum(upd) AS updated
  FROM paired GROUP BY i
)
SELECT idx.d AS snapshot_date,
  coalesce(c.present, 0) AS present, coalesce(c.inserted, 0) AS inserted,
  coalesce(c.updated, 0) AS updated, coalesce(g.deleted, 0) AS deleted
FROM idx LEFT JOIN counts c USING (i) LEFT JOIN gone g USING (i)
