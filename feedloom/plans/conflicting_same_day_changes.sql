-- Keys with more than one distinct state on one snapshot date.
SELECT txn_id, buyer_investor_id, snapshot_date,
  count(DISTINCT row(action, txn_value_usd_mn, txn_status, stage, sector, target_name, country,
    announced_date, _1st_close_date, fee_k, notes)) AS states,
  count(DISTINCT _source_file) AS files,
  count(*) AS rows
FROM deal_changes
WHERE txn_id IS NOT NULL AND buyer_investor_id IS NOT NULL AND snapshot_date IS NOT NULL
GROUP BY txn_id, buyer_investor_id, snapshot_date
HAVING states > 1
