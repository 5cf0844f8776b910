SELECT item_id, name, date_last_modified
FROM item_master
WHERE date_last_modified >= TIMESTAMP '2025-01-01'
