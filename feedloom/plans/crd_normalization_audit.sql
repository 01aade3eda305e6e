-- Advisor-number text in both metric tables classified as clean, padded or junk.
WITH texts AS (
  SELECT 'advisor_vehicle' AS table_name, crd_number AS t FROM advisor_vehicle WHERE crd_number IS NOT NULL
  UNION ALL
  SELECT 'advisor_overall', crd_number FROM advisor_overall WHERE crd_number IS NOT NULL
)
SELECT table_name,
  CASE
    WHEN regexp_full_match(t, '[0-9]+') AND t = CAST(TRY_CAST(t AS BIGINT) AS VARCHAR) THEN 'clean'
    WHEN regexp_full_match(t, '\s*[+-]?[0-9]+\s*') THEN 'padded'
    ELSE 'junk'
  END AS outcome,
  count(*) AS rows, count(DISTINCT t) AS texts
FROM texts
GROUP BY ALL
