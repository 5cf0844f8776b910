SELECT 'transaction_versions' AS table_name, count(*) AS row_count FROM transaction_versions
UNION ALL SELECT 'vendor_master', count(*) FROM vendor_master
UNION ALL SELECT 'employees', count(*) FROM employees
UNION ALL SELECT 'locations', count(*) FROM locations
UNION ALL SELECT 'item_master', count(*) FROM item_master
UNION ALL SELECT 'item_subsidiary_map', count(*) FROM item_subsidiary_map
