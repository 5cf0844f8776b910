WITH documents AS (SELECT *, trandate::DATE AS day FROM ({{current_documents}}))
SELECT d.transaction_id, d.currency_id, r.day AS rate_date, r.exchange_rate AS filled_rate,
       d.total_amount * r.exchange_rate AS reporting_amount
FROM (SELECT * FROM documents WHERE exchange_rate IS NULL) d
LEFT JOIN (
    SELECT currency_id, day, arg_max(exchange_rate, transaction_id) AS exchange_rate
    FROM documents WHERE exchange_rate IS NOT NULL GROUP BY currency_id, day
) r ON r.currency_id = d.currency_id AND r.day <= d.day
QUALIFY row_number() OVER (PARTITION BY d.transaction_id ORDER BY r.day DESC) = 1
