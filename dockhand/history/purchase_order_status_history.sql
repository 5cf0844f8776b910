WITH versions AS (
    SELECT DISTINCT transaction_id, visible_at, status, total_amount
    FROM transaction_versions WHERE transaction_type = 'Purchase Order'
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY visible_at)
              - row_number() OVER (PARTITION BY transaction_id, status ORDER BY visible_at)
                  AS island
    FROM versions
)
SELECT transaction_id, row_number() OVER periods::INT AS period_no, status,
       min(visible_at) AS valid_from, lead(min(visible_at)) OVER periods AS valid_to,
       count(*) AS versions, last(total_amount ORDER BY visible_at) AS total_amount
FROM islands
GROUP BY transaction_id, status, island
WINDOW periods AS (PARTITION BY transaction_id ORDER BY min(visible_at))
