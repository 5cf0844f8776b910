WITH bills AS (
    SELECT transaction_id, entity_id, cents,
           sum(cents) OVER (ORDER BY transaction_id)::BIGINT AS cumulative_cents
    FROM ({{documents_in_cents}})
    WHERE transaction_type = 'Bill' AND cents > 0
)
SELECT *, cumulative_cents // 5000000 - (cumulative_cents - cents) // 5000000 AS hits
FROM bills
WHERE hits > 0
