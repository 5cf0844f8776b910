WITH documents AS ({{documents_in_cents}}),
followers AS (
    SELECT created_from_id AS id, transaction_type AS kind, count(*) AS n, sum(money) AS money
    FROM documents GROUP BY ALL
),
sums AS (
    SELECT transaction_id, o.money AS ordered,
           coalesce(r.n, 0) AS receipts, coalesce(r.money, 0)::DECIMAL(28, 2) AS received,
           coalesce(b.n, 0) AS bills, coalesce(b.money, 0)::DECIMAL(28, 2) AS billed
    FROM documents o
    LEFT JOIN followers r ON r.id = transaction_id AND r.kind = 'Item Receipt'
    LEFT JOIN followers b ON b.id = transaction_id AND b.kind = 'Bill'
    WHERE transaction_type = 'Purchase Order'
)
SELECT *, CASE WHEN ordered IS NULL THEN 'unpriced'
               WHEN receipts = 0 AND bills = 0 THEN 'no_activity'
               WHEN billed > received THEN 'over_billed'
               WHEN received > ordered THEN 'over_received'
               WHEN ordered = received AND ordered = billed THEN 'matched'
               ELSE 'open' END AS outcome
FROM sums
