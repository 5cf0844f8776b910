SELECT 1 AS run_id, list_id, name, extid, isinactive, date_last_modified, code, full_name, parent_id
FROM setup_lists
WHERE list_name = 'ACCOUNTS'
