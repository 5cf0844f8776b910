SELECT transaction_id::VARCHAR AS transaction_id, entity_id::VARCHAR AS entity_id,
       created_from_id::VARCHAR AS created_from_id
FROM transaction_versions
