WITH plain(hierarchy, id, parent_id) AS (
    SELECT 'employees', employee_id, supervisor_id FROM employees
    UNION ALL SELECT 'locations', location_id, parent_id FROM locations
    UNION ALL SELECT 'items', item_id, parent_id FROM item_master
    UNION ALL SELECT 'subsidiaries', subsidiary_id, parent_id FROM subsidiaries
    UNION ALL SELECT 'classes', list_id, parent_id FROM setup_lists WHERE list_name = 'CLASSES'
)
SELECT hierarchy, id, hierarchy || ':' || id AS node, hierarchy || ':' || parent_id AS parent
FROM plain
