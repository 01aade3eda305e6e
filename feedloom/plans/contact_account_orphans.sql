-- Current contacts whose account is missing, unknown or no longer current.
WITH contacts AS (
  SELECT DISTINCT Id, AccountId FROM crm_contacts WHERE __END_AT IS NULL
),
accounts AS (
  SELECT Id, max(CASE WHEN __END_AT IS NULL THEN 1 ELSE 0 END) AS has_current FROM crm_accounts GROUP BY Id
)
SELECT c.Id, c.AccountId,
  CASE WHEN c.AccountId IS NULL THEN 'no_account' WHEN a.Id IS NULL THEN 'unknown_account' ELSE 'closed_account' END AS reason
FROM contacts c LEFT JOIN accounts a ON c.AccountId = a.Id
WHERE c.AccountId IS NULL OR a.Id IS NULL OR a.has_current = 0
