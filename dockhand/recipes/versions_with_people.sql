SELECT transaction_id, visible_at, c.name AS creator_name, a.name AS approver_name
FROM transaction_versions
LEFT JOIN employees c ON c.employee_id = created_by_id
LEFT JOIN employees a ON a.employee_id = po_approver_id
