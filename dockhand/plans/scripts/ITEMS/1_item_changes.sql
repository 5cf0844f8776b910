-- find changed rows
-- An item is staged once for each of its map rows.
WITH incoming AS (
    SELECT DISTINCT
           CAST(item_id AS BIGINT) AS item_id,
           name,
           full_name,
           salesdescription,
           type_name,
           isinactive,
           CAST(parent_id AS BIGINT) AS parent_id,
           parent_name,
           CAST(vendor_id AS BIGINT) AS vendor_id,
           vendor_name,
           asset_account_number,
           expense_account_number,
           income_account_number,
           line_of_business,
           cost_center,
           product_category,
           product_classification,
           CAST(created AS TIMESTAMP_NTZ) AS created,
           CAST(date_last_modified AS TIMESTAMP_NTZ) AS date_last_modified
    FROM staged_items
),
known AS (
    SELECT * EXCEPT (is_retired, changed_in_run) FROM items WHERE NOT is_retired
)
SELECT *, false AS is_retired FROM (SELECT * FROM incoming EXCEPT SELECT * FROM known)
UNION ALL
SELECT *, true AS is_retired FROM known LEFT ANTI JOIN incoming USING (item_id)
