-- Runs of two or more consecutive UTC days on which an endpoint only failed or was skipped.
WITH days AS (
  SELECT endpoint_url, CAST(timezone('UTC', created_timestamp) AS DATE) AS day,
    bool_or(starts_with(status, 'FAILED') OR starts_with(status, 'SKIPPED')) AS failed,
    bool_or(status = 'SUCCESS') AS ok
  FROM audit_log WHERE endpoint_url IS NOT NULL
  GROUP BY ALL
),
failing AS (
  SELECT endpoint_url, day, day - CAST(row_number() OVER (PARTITION BY endpoint_url ORDER BY day) AS INTEGER) AS grp
  FROM days WHERE failed AND NOT ok
)
SELECT endpoint_url, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS days
FROM failing GROUP BY endpoint_url, grp HAVING count(*) >= 2
