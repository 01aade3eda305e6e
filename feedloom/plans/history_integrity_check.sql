-- Broken interval rules per table and Id in the delivered CRM histories.
WITH arows AS (SELECT 'crm_accounts' AS table_name, Id, __START_AT AS s, __END_AT AS e FROM (SELECT DISTINCT * FROM crm_accounts)),
crows AS (SELECT 'crm_contacts' AS table_name, Id, __START_AT AS s, __END_AT AS e FROM (SELECT DISTINCT * FROM crm_contacts)),
trows AS (SELECT 'crm_record_types' AS table_name, Id, __START_AT AS s, __END_AT AS e FROM (SELECT DISTINCT * FROM crm_record_types)),
allrows AS (
  SELECT *, row_number() OVER () AS rid FROM (SELECT * FROM arows UNION ALL SELECT * FROM crows UNION ALL SELECT * FROM trows)
),
versions AS (SELECT table_name, Id, count(*) AS versions FROM allrows GROUP BY ALL),
found AS (
  SELECT table_name, Id, 'multiple_open' AS violation FROM allrows WHERE e IS NULL GROUP BY ALL HAVING count(*) > 1
  UNION
  SELECT a.table_name, a.Id, 'overlap' FROM allrows a JOIN allrows b
    ON a.table_name = b.table_name AND a.Id = b.Id AND a.rid < b.rid
   AND (a.e IS NULL OR a.e > a.s) AND (b.e IS NULL OR b.e > b.s)
   AND a.s < coalesce(b.e, TIMESTAMPTZ '9999-12-31 00:00:00+00') AND b.s < coalesce(a.e, TIMESTAMPTZ '9999-12-31 00:00:00+00')
  UNION
  SELECT table_name, Id, 'empty_interval' FROM allrows WHERE e IS NOT NULL AND e <= s
)
SELECT f.table_name, f.Id, f.violation, v.versions FROM found f JOIN versions v USING (table_name, Id)
