SELECT 1 AS run_id, base_currency_id::VARCHAR AS base_currency_id, branch_id, brn,
       strftime(s.date_last_modified, '%Y-%m-%d %H:%M:%S') AS date_last_modified, edition,
       federal_number, fiscal_calendar_id::VARCHAR AS fiscal_calendar_id, s.full_name,
       s.isinactive, is_elimination, is_moss, legal_entity_account_code, legal_name,
       moss_nexus_id::VARCHAR AS moss_nexus_id, s.name, s.parent_id::VARCHAR AS parent_id,
       purchaseorderamount, purchaseorderquantity, purchaseorderquantitydiff, receiptamount,
       receiptquantity, receiptquantitydiff, state_tax_number, subsidiary_extid,
       subsidiary_id::VARCHAR AS subsidiary_id, tran_num_prefix, uen, url, c.name AS currency
FROM subsidiaries s
LEFT JOIN setup_lists c ON c.list_name = 'CURRENCIES' AND c.list_id = s.base_currency_id
WHERE s.date_last_modified >= TIMESTAMP '1900-01-01'
