SELECT i.item_id, i.name, i.parent_id, p.name AS parent_name
FROM item_master i LEFT JOIN item_master p ON p.item_id = i.parent_id
