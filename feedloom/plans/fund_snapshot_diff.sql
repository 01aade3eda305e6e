-- Funds inserted, updated or deleted between the prepared snapshots of 2025-12-12 and 2025-12-24.
WITH prepared AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY fund_id, snapshot_date ORDER BY load_dts DESC, _source_file DESC, fund_name DESC NULLS LAST, manager_id DESC NULLS LAST, vintage DESC NULLS LAST, fund_size_usd_mn DESC NULLS LAST, status DESC NULLS LAST, strategy DESC NULLS LAST, domicile DESC NULLS LAST
    ) AS rn
    FROM fund_snapshots WHERE fund_id IS NOT NULL AND snapshot_date IS NOT NULL
  ) WHERE rn = 1
),
old AS (SELECT * FROM prepared WHERE snapshot_date = DATE '2025-12-12'),
new AS (SELECT * FROM prepared WHERE snapshot_date = DATE '2025-12-24')
SELECT coalesce(o.fund_id, n.fund_id) AS fund_id,
  CASE WHEN o.fund_id IS NULL THEN 'inserted' WHEN n.fund_id IS NULL THEN 'deleted' ELSE 'updated' END AS change
FROM old o FULL JOIN new n ON o.fund_id = n.fund_id
WHERE o.fund_id IS NULL OR n.fund_id IS NULL OR NOT (o.fund_name IS NOT DISTINCT FROM n.fund_name AND o.manager_id IS NOT DISTINCT FROM n.manager_id AND o.vintage IS NOT DISTINCT FROM n.vintage AND o.fund_size_usd_mn IS NOT DISTINCT FROM n.fund_size_usd_mn AND o.status IS NOT DISTINCT FROM n.status AND o.strategy IS NOT DISTINCT FROM n.strategy AND o.domicile IS NOT DISTINCT FROM n.domicile)
