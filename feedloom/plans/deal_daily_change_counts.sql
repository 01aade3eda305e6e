-- Change rows received and history versions opened and closed per date.
WITH history AS (
  WITH base AS (
    SELECT *, coalesce(upper(action) = 'DELETED', false) AS is_delete
    FROM deal_changes
    WHERE txn_id IS NOT NULL AND buyer_investor_id IS NOT NULL AND snapshot_date IS NOT NULL
  ),
  chosen AS (
    SELECT * FROM (
      SELECT *, row_number() OVER (
        PARTITION BY txn_id, buyer_investor_id, snapshot_date
        ORDER BY load_dts DESC, _source_file DESC, is_delete DESC,
          txn_value_usd_mn DESC NULLS LAST,
          txn_status DESC NULLS LAST,
          stage DESC NULLS LAST,
          sector DESC NULLS LAST,
          target_name DESC NULLS LAST,
          country DESC NULLS LAST,
          announced_date DESC NULLS LAST,
          _1st_close_date DESC NULLS LAST,
          fee_k DESC NULLS LAST,
          notes DESC NULLS LAST
      ) AS rn
      FROM base
    ) WHERE rn = 1
  ),
  compared AS (
    SELECT *,
      lag(is_delete) OVER w AS prev_delete,
      lag(txn_value_usd_mn) OVER w AS prev_txn_value_usd_mn,
      lag(txn_status) OVER w AS prev_txn_status,
      lag(stage) OVER w AS prev_stage,
      lag(sector) OVER w AS prev_sector,
      lag(target_name) OVER w AS prev_target_name,
      lag(country) OVER w AS prev_country,
      lag(announced_date) OVER w AS prev_announced_date,
      lag(_1st_close_date) OVER w AS prev__1st_close_date,
      lag(fee_k) OVER w AS prev_fee_k,
      lag(notes) OVER w AS prev_notes
    FROM chosen
    WINDOW w AS (PARTITION BY txn_id, buyer_investor_id ORDER BY snapshot_date)
  ),
  kept AS (
    SELECT * FROM compared
    WHERE prev_delete IS NULL
       OR is_delete <> prev_delete
       OR (NOT is_delete AND NOT (
        txn_value_usd_mn IS NOT DISTINCT FROM prev_txn_value_usd_mn
        AND txn_status IS NOT DISTINCT FROM prev_txn_status
        AND stage IS NOT DISTINCT FROM prev_stage
        AND sector IS NOT DISTINCT FROM prev_sector
        AND target_name IS NOT DISTINCT FROM prev_target_name
        AND country IS NOT DISTINCT FROM prev_country
        AND announced_date IS NOT DISTINCT FROM prev_announced_date
        AND _1st_close_date IS NOT DISTINCT FROM prev__1st_close_date
        AND fee_k IS NOT DISTINCT FROM prev_fee_k
        AND notes IS NOT DISTINCT FROM prev_notes))
  ),
  linked AS (
    SELECT *, lead(snapshot_date) OVER (PARTITION BY txn_id, buyer_investor_id ORDER BY snapshot_date) AS end_at
    FROM kept
  )
  SELECT txn_id, buyer_investor_id, txn_value_usd_mn, txn_status, stage, sector, target_name, country, announced_date, _1st_close_date, fee_k, notes,
    snapshot_date AS __START_AT, end_at AS __END_AT
  FROM linked
  WHERE NOT is_delete
),
received AS (
  SELECT snapshot_date, count(*) AS rows_received FROM deal_changes WHERE snapshot_date IS NOT NULL GROUP BY 1
),
opened AS (SELECT __START_AT AS snapshot_date, count(*) AS versions_opened FROM history GROUP BY 1),
closed AS (SELECT __END_AT AS snapshot_date, count(*) AS versions_closed FROM history WHERE __END_AT IS NOT NULL GROUP BY 1),
days AS (SELECT snapshot_date FROM received UNION SELECT snapshot_date FROM opened UNION SELECT snapshot_date FROM closed)
SELECT d.snapshot_date,
  coalesce(r.rows_received, 0) AS rows_received,
  coalesce(o.versions_opened, 0) AS versions_opened,
  coalesce(c.versions_closed, 0) AS versions_closed
FROM days d
LEFT JOIN received r USING (snapshot_date)
LEFT JOIN opened o USING (snapshot_date)
LEFT JOIN closed c USING (snapshot_date)
