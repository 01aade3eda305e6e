-- Contacts as type-2 history of (AccountId, Rep_CRD__c, Email) keyed by Id, sequenced by SystemModstamp.
WITH base AS (
  SELECT Id, SystemModstamp, AccountId, Rep_CRD__c, Email, coalesce(IsDeleted, false) AS is_delete
  FROM crm_contacts
  WHERE Id IS NOT NULL AND SystemModstamp IS NOT NULL
),
chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY Id, SystemModstamp ORDER BY is_delete DESC, AccountId DESC NULLS LAST, Rep_CRD__c DESC NULLS LAST, Email DESC NULLS LAST) AS rn
    FROM base
  ) WHERE rn = 1
),
compared AS (
  SELECT *, lag(is_delete) OVER w AS prev_delete, CASE WHEN AccountId IS NOT DISTINCT FROM lag(AccountId) OVER w AND Rep_CRD__c IS NOT DISTINCT FROM lag(Rep_CRD__c) OVER w AND Email IS NOT DISTINCT FROM lag(Email) OVER w THEN 1 ELSE 0 END AS same
  FROM chosen
  WINDOW w AS (PARTITION BY Id ORDER BY SystemModstamp)
),
kept AS (
  SELECT * FROM compared
  WHERE prev_delete IS NULL OR is_delete <> prev_delete OR (NOT is_delete AND same = 0)
),
linked AS (
  SELECT *, lead(SystemModstamp) OVER (PARTITION BY Id ORDER BY SystemModstamp) AS end_at FROM kept
)
SELECT Id, AccountId, Rep_CRD__c, Email, SystemModstamp AS __START_AT, end_at AS __END_AT
FROM linked WHERE NOT is_delete
