-- Per month: overall advisor rows and how many find a firm, a CRM contact and a vehicle row.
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
contacts AS (
  SELECT * FROM crm_contacts WHERE __END_AT IS NULL AND Rep_CRD__c IS NOT NULL
),
eligible_accounts AS (
  SELECT DISTINCT Id FROM crm_accounts
  WHERE __END_AT IS NULL AND (Funds_Available__c LIKE '%OZ%' OR Funds_Available__c LIKE '%All Funds%')
),
identity AS (
  SELECT Rep_CRD__c AS crd_number FROM (
    SELECT *, row_number() OVER (PARTITION BY Rep_CRD__c ORDER BY LastModifiedDate DESC, X18_Digit_Contact_ID__c NULLS FIRST) AS rn
    FROM contacts WHERE AccountId IN (SELECT Id FROM eligible_accounts)
  ) WHERE rn = 1
),
firm_keys AS (SELECT DISTINCT month, firm_key FROM firms WHERE firm_key IS NOT NULL),
contact_keys AS (SELECT DISTINCT CASE WHEN regexp_full_match(trim(crd_number), '[+-]?[0-9]+') THEN TRY_CAST(trim(crd_number) AS BIGINT) END AS k FROM identity),
vehicle_keys AS (
  SELECT DISTINCT as_of_date AS month, CASE WHEN regexp_full_match(trim(crd_number), '[+-]?[0-9]+') THEN TRY_CAST(trim(crd_number) AS BIGINT) END AS k FROM advisor_vehicle
  WHERE asset_class = 'Real Estate' AND vehicle_wrapper = 'DST 1031 - Opportunity Zone Fund'
),
base AS (
  SELECT o.as_of_date, o.firm_crd, CASE WHEN regexp_full_match(trim(o.crd_number), '[+-]?[0-9]+') THEN TRY_CAST(trim(o.crd_number) AS BIGINT) END AS k FROM advisor_overall o
  WHERE (o.contact_name IS NULL OR NOT starts_with(o.contact_name, 'House'))
    AND o.as_of_date IN (SELECT as_of_date FROM vehicle_days)
)
SELECT b.as_of_date, count(*) AS rows,
  count(fk.firm_key) AS firm_matched, count(ck.k) AS contact_matched, count(vk.k) AS vehicle_matched
FROM base b
LEFT JOIN firm_keys fk ON fk.month = b.as_of_date AND fk.firm_key = b.firm_crd
LEFT JOIN contact_keys ck ON ck.k = b.k
LEFT JOIN vehicle_keys vk ON vk.month = b.as_of_date AND vk.k = b.k
GROUP BY b.as_of_date
