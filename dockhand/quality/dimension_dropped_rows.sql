WITH records(entity, record_id, modified, further_reason) AS (
    SELECT 'VENDORS', vendor_id, date_last_modified, NULL FROM vendor_master
    UNION ALL
    SELECT 'EMPLOYEES', employee_id, date_last_modified,
           if(subsidiary_id IN (SELECT subsidiary_id FROM subsidiaries), NULL, 'no_subsidiary')
    FROM employees
    UNION ALL
    SELECT 'ITEMS', item_id, date_last_modified, CASE
        WHEN item_id IN (SELECT item_id FROM setup_lists WHERE list_name = 'TAX_ITEMS')
            THEN 'tax_item'
        WHEN item_id NOT IN (
            SELECT item_id FROM item_subsidiary_map JOIN subsidiaries USING (subsidiary_id)
            WHERE subsidiaries.name = 'Orvane Southern Limited'
        ) THEN 'out_of_scope'
    END
    FROM item_master
)
SELECT entity, record_id,
       CASE WHEN modified IS NULL THEN 'no_modified_time'
            WHEN modified < TIMESTAMP '1900-01-01' THEN 'before_bound'
            ELSE further_reason END AS reason
FROM records
WHERE reason IS NOT NULL
