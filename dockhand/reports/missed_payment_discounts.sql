WITH eligible AS (
    SELECT entity_id, amount * percentage_discount / 100 AS discount,
           closed::DATE - trandate::DATE > discount_days AS is_missed
    FROM ({{current_documents}}) JOIN payment_terms USING (payment_terms_id)
    WHERE transaction_type = 'Bill' AND total_amount > 0 AND exchange_rate > 0
      AND percentage_discount > 0 AND is_missed IS NOT NULL
)
SELECT entity_id, count(*) AS eligible_bills, sum(discount) AS offered,
       count(*) FILTER (is_missed) AS missed_bills,
       coalesce(sum(discount) FILTER (is_missed), 0) AS lost
FROM eligible
GROUP BY entity_id
