WITH documents AS (
    SELECT transaction_id AS id, created_from_id AS source, transaction_type AS kind,
           trandate::DATE AS day
    FROM ({{current_documents}}) WHERE trandate IS NOT NULL
),
reached(id, stage, day) AS (
    SELECT source, 'receipt', min(day) FROM documents WHERE kind = 'Item Receipt' GROUP BY source
    UNION ALL
    SELECT source, 'bill', min(day) FROM documents WHERE kind = 'Bill' GROUP BY source
    UNION ALL
    SELECT b.source, 'payment', max(p.day)
    FROM documents b JOIN documents p ON p.source = b.id
    WHERE b.kind = 'Bill' AND p.kind = 'Bill Payment'
    GROUP BY b.source
),
durations AS (
    SELECT date_trunc('month', o.day)::DATE AS order_month, stage, (r.day - o.day)::INT AS days
    FROM documents o JOIN reached r USING (id)
    WHERE kind = 'Purchase Order'
)
SELECT order_month, stage, count(*) AS orders, avg(days) AS mean_days,
       list(days ORDER BY days)[(count(*) * 50 + 99) // 100] AS median_days,
       list(days ORDER BY days)[(count(*) * 90 + 99) // 100] AS p90_days
FROM durations
GROUP BY order_month, stage
