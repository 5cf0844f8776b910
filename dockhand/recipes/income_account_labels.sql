SELECT i.item_id, a.code || ' ' || a.full_name AS label,
       if(a.list_id IS NULL, NULL, concat(a.code, ' ', a.full_name)) AS lenient_label
FROM item_master i
LEFT JOIN setup_lists a ON a.list_name = 'ACCOUNTS' AND a.list_id = i.income_account_id
