WITH links AS (SELECT subsidiary_id AS node, parent_id AS parent FROM subsidiaries),
monthly AS (
    SELECT ancestor AS subsidiary_id, date_trunc('month', trandate)::DATE AS month,
           count(*) AS orders, sum(o.amount) AS amount,
           coalesce(sum(o.amount) FILTER (distance = 0), 0) AS own_amount
    FROM ({{current_orders}}) o
    JOIN vendor_master ON vendor_id = entity_id
    JOIN ({{rooted_pairs}}) ON node = subsidiary
    WHERE o.amount IS NOT NULL AND trandate IS NOT NULL AND is_intercompany IS DISTINCT FROM 'Yes'
    GROUP BY ALL
)
SELECT *, sum(amount) OVER (PARTITION BY subsidiary_id, year(month) ORDER BY month) AS ytd_amount
FROM monthly
