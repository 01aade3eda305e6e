-- Firm numbers held by more than one current account, with the account kept.
WITH current_firms AS (
  SELECT * FROM crm_accounts WHERE __END_AT IS NULL AND Firm_CRD__c IS NOT NULL
),
kept AS (
  SELECT Firm_CRD__c, Id FROM (
    SELECT *, row_number() OVER (
      PARTITION BY Firm_CRD__c ORDER BY LastModifiedDate DESC, Id, __START_AT DESC
    ) AS rn
    FROM current_firms
  ) WHERE rn = 1
)
SELECT c.Firm_CRD__c AS firm_crd, count(DISTINCT c.Id) AS accounts, any_value(k.Id) AS kept_id
FROM current_firms c JOIN kept k USING (Firm_CRD__c)
GROUP BY c.Firm_CRD__c
HAVING count(DISTINCT c.Id) > 1
