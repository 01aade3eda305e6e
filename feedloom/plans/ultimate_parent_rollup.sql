-- Top parent of each current account by following parent links (stopping at roots, unknown parents and cycles).
WITH RECURSIVE current_accounts AS (
  SELECT Id, ParentId, AUM__c FROM (
    SELECT *, row_number() OVER (PARTITION BY Id ORDER BY __START_AT DESC) AS rn
    FROM crm_accounts WHERE __END_AT IS NULL
  ) WHERE rn = 1
),
walk(Id, node, path, depth) AS (
  SELECT Id, Id, [Id], 0 FROM current_accounts
  UNION ALL
  SELECT w.Id, c.Id, list_append(w.path, c.Id), w.depth + 1
  FROM walk w
  JOIN current_accounts n ON n.Id = w.node
  JOIN current_accounts c ON c.Id = n.ParentId
  WHERE NOT list_contains(w.path, c.Id)
),
tops AS (
  SELECT Id, arg_max(node, depth) AS ultimate_parent_id, CAST(max(depth) AS INTEGER) AS depth FROM walk GROUP BY Id
),
groups AS (
  SELECT t.ultimate_parent_id, sum(c.AUM__c) AS group_aum FROM tops t JOIN current_accounts c USING (Id) GROUP BY 1
)
SELECT t.Id, t.ultimate_parent_id, t.depth, g.group_aum FROM tops t JOIN groups g USING (ultimate_parent_id)
