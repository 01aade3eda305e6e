-- The 20 transactions with the most change rows.
SELECT txn_id, change_rows, rank FROM (
  SELECT txn_id, count(*) AS change_rows, row_number() OVER (ORDER BY count(*) DESC, txn_id) AS rank
  FROM deal_changes
  WHERE txn_id IS NOT NULL
  GROUP BY txn_id
) WHERE rank <= 20
