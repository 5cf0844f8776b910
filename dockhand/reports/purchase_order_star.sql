SELECT transaction_id, trandate::DATE AS order_date, v.name AS vendor_name,
       s.name AS subsidiary_name, b.name AS buyer_name, a.name AS approver_name,
       l.name AS location_name, t.name AS terms_name, c.name AS currency_name,
       amount AS reporting_amount,
       (list_count([entity_id, created_by_id, po_approver_id, o.location_id, o.payment_terms_id,
                    o.currency_id])
        - list_count([v.vendor_id, b.employee_id, a.employee_id, l.location_id, t.payment_terms_id,
                      c.list_id]))::INT AS unresolved_keys
FROM ({{current_orders}}) o
LEFT JOIN vendor_master v ON v.vendor_id = o.entity_id
LEFT JOIN subsidiaries s ON s.subsidiary_id = v.subsidiary
LEFT JOIN employees b ON b.employee_id = o.created_by_id
LEFT JOIN employees a ON a.employee_id = o.po_approver_id
LEFT JOIN locations l ON l.location_id = o.location_id
LEFT JOIN payment_terms t ON t.payment_terms_id = o.payment_terms_id
LEFT JOIN setup_lists c ON c.list_name = 'CURRENCIES' AND c.list_id = o.currency_id
