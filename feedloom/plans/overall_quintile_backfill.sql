-- Overall alternatives quintile of every month, firm eligibility from the CRM state at month end.
WITH vehicle_days AS (SELECT DISTINCT as_of_date FROM advisor_vehicle),
edges AS (
  SELECT as_of_date AS month, timezone('UTC', CAST(as_of_date + INTERVAL 1 DAY AS TIMESTAMP)) AS edge FROM vehicle_days
),
accounts_at AS (
  SELECT a.*, e.month FROM crm_accounts a
  JOIN edges e ON a.__START_AT < e.edge AND (a.__END_AT IS NULL OR a.__END_AT >= e.edge)
  WHERE a.Firm_CRD__c IS NOT NULL
),
types_at AS (
  SELECT t.Id, e.month FROM crm_record_types t
  JOIN edges e ON t.__START_AT < e.edge AND (t.__END_AT IS NULL OR t.__END_AT >= e.edge)
),
firms AS (
  SELECT f.month, CASE WHEN regexp_full_match(trim(f.Firm_CRD__c), '[+-]?[0-9]+') THEN TRY_CAST(trim(f.Firm_CRD__c) AS BIGINT) END AS firm_key, f.Funds_Available__c AS funds_available
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY month, Firm_CRD__c ORDER BY LastModifiedDate DESC, Id, __START_AT DESC
    ) AS rn
    FROM accounts_at
  ) f
  LEFT JOIN types_at t ON t.Id = f.RecordTypeId AND t.month = f.month
  WHERE f.rn = 1
),
joined AS (
  SELECT o.as_of_date, o.contact_id, o.crd_number, o.firm_crd, f.funds_available, o.rank_aum,
    (f.funds_available IS NOT NULL AND f.funds_available <> '#N/A' AND o.rank_aum IS NOT NULL) AS eligible
  FROM advisor_overall o
  LEFT JOIN firms f ON f.month = o.as_of_date AND f.firm_key = o.firm_crd
  WHERE o.contact_name IS NULL OR NOT starts_with(o.contact_name, 'House')
),
scored AS (
  SELECT as_of_date, contact_id, crd_number, firm_crd, funds_available, rank_aum,
    CASE WHEN eligible THEN 6 - NTILE(5) OVER (
      PARTITION BY as_of_date, eligible
      ORDER BY rank_aum NULLS LAST, contact_id NULLS LAST, crd_number NULLS LAST, firm_crd NULLS LAST, funds_available NULLS LAST
    ) END AS overall_alt_quintile
  FROM joined
)
SELECT * FROM scored
