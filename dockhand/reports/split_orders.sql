WITH placed AS (
    SELECT *, coalesce(create_date > lag(create_date) OVER pair + INTERVAL 72 HOUR, true) AS starts
    FROM ({{documents_in_cents}})
    WHERE transaction_type = 'Purchase Order' AND cents > 0 AND entity_id IS NOT NULL
      AND create_date IS NOT NULL
    WINDOW pair AS (PARTITION BY created_by_id, entity_id ORDER BY create_date)
),
numbered AS (
    SELECT *, sum(starts::INT)
           OVER (PARTITION BY created_by_id, entity_id ORDER BY create_date) AS n
    FROM placed
)
SELECT created_by_id, entity_id, min(create_date) AS first_created,
       max(create_date) AS last_created,
       count(*) AS orders, sum(cents)::BIGINT AS total_cents, approvallimit
FROM numbered JOIN employees ON employee_id = created_by_id
GROUP BY created_by_id, entity_id, n, approvallimit
HAVING max(cents) <= 100 * approvallimit AND sum(cents) > 100 * approvallimit
