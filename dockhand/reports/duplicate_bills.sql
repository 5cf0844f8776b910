WITH documents AS (
    SELECT *, upper(regexp_replace(external_ref_number, '[^A-Za-z0-9]', '', 'g')) AS reference
    FROM ({{documents_in_cents}})
)
SELECT transaction_id,
       min(transaction_id) OVER (PARTITION BY entity_id, reference, money) AS original_id,
       entity_id, reference, money AS amount,
       (SELECT coalesce(sum(money), 0)::DECIMAL(28, 2) FROM documents
        WHERE transaction_type = 'Bill Payment' AND created_from_id = b.transaction_id) AS paid
FROM documents b
WHERE transaction_type = 'Bill' AND entity_id IS NOT NULL AND money IS NOT NULL AND reference <> ''
QUALIFY transaction_id > original_id
