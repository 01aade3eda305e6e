-- Rows and distinct runs per exact status value, with the status class.
SELECT status, count(*) AS rows, count(DISTINCT run_id) AS runs,
  CASE
    WHEN status IN ('SUCCESS', 'SKIPPED', 'SKIPPED_403', 'FAILED_RETRIES_EXHAUSTED', 'FAILED_TIMEOUT', 'FAILED_EXCEPTION')
      OR regexp_full_match(status, 'FAILED_[0-9]{3}') THEN 'emitted'
    WHEN status IN ('RUNNING', 'FAILED', 'RETRYING') THEN 'documented'
    ELSE 'unknown'
  END AS class
FROM audit_log
GROUP BY status
