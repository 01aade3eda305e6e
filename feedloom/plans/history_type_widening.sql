WITH batch AS (
    SELECT DISTINCT ON (holding_id, "__START_AT") * FROM holding_batch
), kept AS (
    SELECT h.* FROM holding_history h ANTI JOIN batch b ON h.holding_id = b.holding_id AND h."__START_AT" = b."__START_AT"
)
SELECT holding_id, holding_name, status, CAST(investors AS BIGINT) AS investors, CAST(lock_up_months AS VARCHAR) AS lock_up_months,
       CAST(units AS DECIMAL(28, 4)) AS units, CAST(nav AS DECIMAL(30, 6)) AS nav, CAST(price AS DECIMAL(28, 6)) AS price,
       CAST(valued_at AS TIMESTAMP) AS valued_at, "__START_AT", "__END_AT", CAST(NULL AS DECIMAL(9, 4)) AS net_irr
FROM kept
UNION ALL
SELECT holding_id, holding_name, status, investors, lock_up_months, units, nav, CAST(price AS DECIMAL(28, 6)),
       CAST(valued_at AT TIME ZONE 'UTC' AS TIMESTAMP), "__START_AT", "__END_AT", net_irr
FROM batch
