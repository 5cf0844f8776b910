WITH documents AS (
    SELECT *, coalesce(total_amount::VARCHAR::DECIMAL(28, 2), 0) AS money
    FROM transaction_versions WHERE visible_at < TIMESTAMP '2025-07-01'
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY visible_at DESC) = 1
),
balances AS (
    SELECT entity_id, currency_id, DATE '2025-07-01' - due_date::DATE AS overdue,
           money
           - (SELECT coalesce(sum(money), 0) FROM documents
              WHERE transaction_type = 'Bill Payment' AND created_from_id = b.transaction_id)
           + (SELECT coalesce(sum(money), 0) FROM documents
              WHERE transaction_type = 'Bill Credit' AND created_from_id = b.transaction_id) AS owed
    FROM documents b
    WHERE transaction_type = 'Bill'
)
SELECT entity_id, currency_id,
       CASE WHEN overdue <= 0 THEN 'not_due' WHEN overdue <= 30 THEN '1_30'
            WHEN overdue <= 60 THEN '31_60' WHEN overdue <= 90 THEN '61_90'
            WHEN overdue > 90 THEN 'over_90' ELSE 'undated' END AS bucket,
       count(*) AS bills, sum(owed)::DECIMAL(28, 2) AS balance
FROM balances
WHERE owed > 0
GROUP BY ALL
