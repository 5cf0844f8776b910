WITH spend AS (
    SELECT entity_id, sum(cents) AS cents
    FROM ({{documents_in_cents}}) d
    WHERE transaction_type = 'Purchase Order' AND d.cents > 0 AND entity_id IS NOT NULL
    GROUP BY entity_id
),
ranked AS (
    SELECT *, row_number() OVER by_spend AS spend_rank, sum(cents) OVER by_spend AS so_far,
           sum(cents) OVER () AS overall
    FROM spend
    WINDOW by_spend AS (ORDER BY cents DESC, entity_id)
)
SELECT entity_id, cents::BIGINT AS spend_cents, spend_rank, so_far / overall AS cumulative_share,
       CASE WHEN (so_far - cents) * 100 < overall * 80 THEN 'A'
            WHEN (so_far - cents) * 100 < overall * 95 THEN 'B' ELSE 'C' END AS band
FROM ranked
