SELECT 1 AS run_id, * FROM item_subsidiary_map
