WITH fact AS (
    SELECT * FROM ({{current_orders}}) WHERE date_last_modified >= TIMESTAMP '1900-01-01'
),
sizes(entity, kind, staged_rows) AS (
    SELECT 'CURRENCIES', 'dimension', count(*) FROM ({{dim_currencies}})
    UNION ALL SELECT 'CLASSES', 'dimension', count(*) FROM ({{dim_classes}})
    UNION ALL SELECT 'SUBSIDIARIES', 'dimension', count(*) FROM ({{dim_subsidiaries}})
    UNION ALL SELECT 'VENDORS', 'dimension', count(*) FROM ({{dim_vendors}})
    UNION ALL SELECT 'PAYMENT_TERMS', 'dimension', count(*) FROM ({{dim_payment_terms}})
    UNION ALL SELECT 'EMPLOYEES', 'dimension', count(*) FROM ({{dim_employees}})
    UNION ALL SELECT 'ITEMS', 'dimension', count(*) FROM ({{dim_items}})
    UNION ALL SELECT 'LOCATIONS', 'dimension', count(*) FROM locations
    UNION ALL SELECT 'TAX_ITEMS', 'dimension', count(*)
        FROM setup_lists WHERE list_name = 'TAX_ITEMS'
    UNION ALL SELECT 'CUSTOM_FORM', 'flat_file', count(*) FROM ({{custom_form_records}})
    UNION ALL SELECT 'PURCHASE_ORDERS', 'fact', count(*) FROM fact
)
SELECT entity, kind, 1 AS run_id, 'SUCCESS' AS status, staged_rows,
       CASE WHEN kind = 'fact'
            THEN coalesce((SELECT max(date_last_modified) FROM fact), TIMESTAMP '1900-01-01')
       END AS mark
FROM sizes
