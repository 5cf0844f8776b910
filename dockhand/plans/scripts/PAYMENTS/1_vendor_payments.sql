-- total the payments
SELECT entity_id, currency_id, count(*) AS payments, sum(total_amount) AS amount
FROM payments
GROUP BY entity_id, currency_id
