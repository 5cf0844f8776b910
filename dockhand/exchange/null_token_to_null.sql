SELECT transaction_id, visible_at, nullif(v.tranid, 'null') AS tranid,
       nullif(v.external_ref_number, 'null') AS external_ref_number,
       nullif(v.memo, 'null') AS memo, nullif(v.billaddress, 'null') AS billaddress,
       len(list_filter(
           [v.tranid, v.external_ref_number, v.memo, v.billaddress], lambda text: text = 'null'
       ))::INT AS tokens_replaced
FROM transaction_versions v
