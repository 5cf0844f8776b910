SELECT column_name, key_value, count(*) AS approx_rows,
       sum(count(*)) OVER (PARTITION BY column_name)::BIGINT AS column_rows
FROM (SELECT entity_id, created_by_id, po_approver_id, location_id FROM transaction_versions)
UNPIVOT (key_value FOR column_name IN (entity_id, created_by_id, po_approver_id, location_id))
GROUP BY column_name, key_value
QUALIFY approx_rows * 100 >= column_rows
