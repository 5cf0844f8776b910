SELECT * FROM ({{current_documents}}) WHERE transaction_type = 'Purchase Order'
