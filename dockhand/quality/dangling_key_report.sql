WITH relations(relation, used, existing) AS (
    SELECT 'transaction_versions.entity_id', list(entity_id),
           (SELECT list(vendor_id) FROM vendor_master) FROM transaction_versions
    UNION ALL SELECT 'transaction_versions.created_by_id', list(created_by_id),
           (SELECT list(employee_id) FROM employees) FROM transaction_versions
    UNION ALL SELECT 'transaction_versions.location_id', list(location_id),
           (SELECT list(location_id) FROM locations) FROM transaction_versions
    UNION ALL SELECT 'transaction_versions.created_from_id', list(created_from_id),
           (SELECT list(transaction_id) FROM transaction_versions) FROM transaction_versions
    UNION ALL SELECT 'employees.supervisor_id', list(supervisor_id),
           (SELECT list(employee_id) FROM employees) FROM employees
    UNION ALL SELECT 'employees.subsidiary_id', list(subsidiary_id),
           (SELECT list(subsidiary_id) FROM subsidiaries) FROM employees
    UNION ALL SELECT 'vendor_master.subsidiary', list(subsidiary),
           (SELECT list(subsidiary_id) FROM subsidiaries) FROM vendor_master
    UNION ALL SELECT 'item_master.vendor_id', list(vendor_id),
           (SELECT list(vendor_id) FROM vendor_master) FROM item_master
    UNION ALL SELECT 'item_subsidiary_map.item_id', list(item_id),
           (SELECT list(item_id) FROM item_master) FROM item_subsidiary_map
    UNION ALL SELECT 'item_subsidiary_map.subsidiary_id', list(subsidiary_id),
           (SELECT list(subsidiary_id) FROM subsidiaries) FROM item_subsidiary_map
),
dangling AS (
    SELECT * FROM (SELECT relation, unnest(used) AS key FROM relations)
    ANTI JOIN (SELECT relation, unnest(existing) AS key FROM relations) USING (relation, key)
)
SELECT relation, coalesce(len(used), 0) AS total_rows,
       coalesce(len(used) - list_count(used), 0) AS null_rows,
       (SELECT count(key) FROM dangling d WHERE d.relation = r.relation) AS dangling_rows,
       (SELECT count(DISTINCT key) FROM dangling d WHERE d.relation = r.relation) AS dangling_keys
FROM relations r
