SELECT *, total_amount * exchange_rate AS amount
FROM transaction_versions
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY visible_at DESC) = 1
