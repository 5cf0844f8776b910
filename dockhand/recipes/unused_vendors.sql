SELECT vendor_id, name
FROM vendor_master
WHERE NOT EXISTS (SELECT 1 FROM transaction_versions WHERE entity_id = vendor_id)
