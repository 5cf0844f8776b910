WITH dimensions(entity, noun, size) AS (
    SELECT 'VENDORS', 'vendor', count(*) FROM ({{dim_vendors}})
    UNION ALL SELECT 'EMPLOYEES', 'employee', count(*) FROM ({{dim_employees}})
    UNION ALL SELECT 'ITEMS', 'item', count(DISTINCT item_id) FROM ({{dim_items}})
),
delta AS (SELECT * FROM ({{current_orders}}) WHERE date_last_modified >= TIMESTAMP '1900-01-01'),
steps(entity, step_no, label, table_name, step_rows) AS (
    SELECT entity, 1, 'find changed rows', noun || '_changes', size FROM dimensions
    UNION ALL
    SELECT entity, 2, 'apply changes', noun || 's', size FROM dimensions
    UNION ALL
    SELECT 'PURCHASE_ORDERS', 1, 'merge the delta', 'purchase_orders', count(*) FROM delta
    UNION ALL
    SELECT 'PURCHASE_ORDERS', 2, 'total the touched ranges', 'vendor_range_totals',
           count(DISTINCT (entity_id, floor(transaction_id / 4096)))
    FROM delta WHERE entity_id IS NOT NULL
    UNION ALL
    SELECT 'PURCHASE_ORDERS', 3, 'find touched vendors', 'touched_vendors',
           count(DISTINCT entity_id)
    FROM delta
    UNION ALL
    SELECT 'PURCHASE_ORDERS', 4, 'refresh vendor exposure', 'vendor_exposure',
           count(DISTINCT entity_id)
    FROM delta
)
SELECT 1 AS run_id, entity, step_no, label, table_name, 'done' AS outcome, step_rows
FROM steps
WHERE entity <> 'PURCHASE_ORDERS' OR EXISTS (SELECT 1 FROM delta)
