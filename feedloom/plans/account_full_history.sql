-- The full account history view with an empty archive twin: distinct live rows.
SELECT DISTINCT * FROM crm_accounts
