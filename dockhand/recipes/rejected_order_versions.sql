SELECT transaction_id, visible_at, po_approver_id, total_amount
FROM transaction_versions
WHERE transaction_type = 'Purchase Order' AND approval_status = 'Rejected'
