SELECT 1 AS run_id, list_id, name, extid, isinactive, date_last_modified, item_id
FROM setup_lists
WHERE list_name = 'TAX_ITEMS'
