WITH accounts AS (
    SELECT list_id AS id, code || ' ' || full_name AS label
    FROM setup_lists WHERE list_name = 'ACCOUNTS'
),
lists AS (SELECT list_name AS list, list_id AS id, name AS label, code FROM setup_lists)
SELECT 1 AS run_id, i.item_id::VARCHAR AS item_id,
       regexp_replace(i.name, '[\r\n]', ' ', 'g') AS name,
       regexp_replace(i.full_name, '[\r\n]', ' ', 'g') AS full_name,
       regexp_replace(i.salesdescription, '[\r\n]', ' ', 'g') AS salesdescription,
       i.type_name, i.isinactive, strftime(i.created, '%Y-%m-%d %H:%M:%S') AS created,
       strftime(i.date_last_modified, '%Y-%m-%d %H:%M:%S') AS date_last_modified,
       i.asset_account_id::VARCHAR AS asset_account_id,
       (SELECT label FROM accounts WHERE id = i.asset_account_id) AS asset_account_number,
       i.bill_exch_rate_var_account_id::VARCHAR AS bill_exch_rate_var_account_id,
       (SELECT label FROM accounts WHERE id = i.bill_exch_rate_var_account_id)
           AS bill_exch_rate_var_account_number,
       i.bill_price_variance_account_id::VARCHAR AS bill_price_variance_account_id,
       (SELECT label FROM accounts WHERE id = i.bill_price_variance_account_id)
           AS bill_price_variance_account_number,
       i.bill_qty_variance_account_id::VARCHAR AS bill_qty_variance_account_id,
       (SELECT label FROM accounts WHERE id = i.bill_qty_variance_account_id)
           AS bill_qty_variance_account_number,
       i.expense_account_id::VARCHAR AS expense_account_id,
       (SELECT label FROM accounts WHERE id = i.expense_account_id) AS expense_account_number,
       i.income_account_id::VARCHAR AS income_account_id,
       (SELECT label FROM accounts WHERE id = i.income_account_id) AS income_account_number,
       i.prod_price_var_account_id::VARCHAR AS prod_price_var_account_id,
       (SELECT label FROM accounts WHERE id = i.prod_price_var_account_id)
           AS prod_price_var_account_number,
       i.prod_qty_var_account_id::VARCHAR AS prod_qty_var_account_id,
       (SELECT label FROM accounts WHERE id = i.prod_qty_var_account_id)
           AS prod_qty_var_account_number,
       i.class_id::VARCHAR AS class_id,
       (SELECT label FROM lists WHERE list = 'CLASSES' AND id = i.class_id) AS line_of_business,
       i.department_id::VARCHAR AS department_id,
       (SELECT label FROM lists WHERE list = 'DEPARTMENTS' AND id = i.department_id) AS cost_center,
       i.isbn_id::VARCHAR AS isbn_id,
       (SELECT label FROM lists WHERE list = 'ISBN' AND id = i.isbn_id) AS isbn_name,
       i.location_id::VARCHAR AS location_id,
       (SELECT l.name FROM locations l WHERE l.location_id = i.location_id) AS locations,
       i.parent_id::VARCHAR AS parent_id,
       (SELECT p.name FROM item_master p WHERE p.item_id = i.parent_id) AS parent_name,
       i.vendor_id::VARCHAR AS vendor_id,
       (SELECT v.name FROM vendor_master v WHERE v.vendor_id = i.vendor_id) AS vendor_name,
       i.product_category_id::VARCHAR AS product_category_id,
       (SELECT label FROM lists WHERE list = 'PRODUCT_CATEGORY' AND id = i.product_category_id)
           AS product_category,
       i.item_type_id::VARCHAR AS item_type_id,
       (SELECT label FROM lists WHERE list = 'ITEM_TYPE' AND id = i.item_type_id) AS item_type,
       i.product_type_anz_id::VARCHAR AS product_type_anz_id,
       (SELECT label FROM lists WHERE list = 'PRODUCT_TYPE' AND id = i.product_type_anz_id)
           AS product_type,
       i.product_seriesfamily_id::VARCHAR AS product_seriesfamily_id,
       (SELECT label FROM lists
        WHERE list = 'PRODUCT_SERIESFAMILY' AND id = i.product_seriesfamily_id)
           AS product_seriesfamily,
       i.product_classification_id::VARCHAR AS product_classification_id,
       (SELECT code || ' ' || label FROM lists
        WHERE list = 'PRODUCT_CLASSIFICATION' AND id = i.product_classification_id)
           AS product_classification
FROM item_master i
JOIN item_subsidiary_map m ON m.item_id = i.item_id
JOIN subsidiaries s ON s.subsidiary_id = m.subsidiary_id AND s.name = 'Orvane Southern Limited'
WHERE i.date_last_modified >= TIMESTAMP '1900-01-01'
  AND NOT EXISTS (
      SELECT 1 FROM setup_lists t WHERE t.list_name = 'TAX_ITEMS' AND t.item_id = i.item_id
  )
