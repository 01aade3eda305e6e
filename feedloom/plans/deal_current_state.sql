-- Latest state per transaction-investor key; keys whose latest change is a delete are absent.
WITH base AS (
  SELECT *, coalesce(upper(action) = 'DELETED', false) AS is_delete
  FROM deal_changes
  WHERE txn_id IS NOT NULL AND buyer_investor_id IS NOT NULL AND snapshot_date IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY txn_id, buyer_investor_id
    ORDER BY snapshot_date DESC, load_dts DESC, _source_file DESC, is_delete DESC, txn_value_usd_mn DESC NULLS LAST, txn_status DESC NULLS LAST, stage DESC NULLS LAST, sector DESC NULLS LAST, target_name DESC NULLS LAST, country DESC NULLS LAST, announced_date DESC NULLS LAST, _1st_close_date DESC NULLS LAST, fee_k DESC NULLS LAST, notes DESC NULLS LAST
  ) AS rn
  FROM base
)
SELECT txn_id, buyer_investor_id, txn_value_usd_mn, txn_status, stage, sector, target_name, country, announced_date, _1st_close_date, fee_k, notes, snapshot_date AS last_changed
FROM ranked
WHERE rn = 1 AND NOT is_delete
