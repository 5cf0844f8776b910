WITH links AS (SELECT item_id AS node, parent_id AS parent FROM item_master),
nearest AS (
    SELECT start, node, steps, expense_account_id
    FROM ({{walks}}) JOIN item_master ON item_id = node
    WHERE expense_account_id IS NOT NULL
    QUALIFY steps = min(steps) OVER (PARTITION BY start)
)
SELECT i.item_id, n.node AS source_item_id, n.steps AS distance, n.expense_account_id,
       a.code || ' ' || a.full_name AS account_label
FROM item_master i
LEFT JOIN nearest n ON n.start = i.item_id
LEFT JOIN setup_lists a ON a.list_name = 'ACCOUNTS' AND a.list_id = n.expense_account_id
