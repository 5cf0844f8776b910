SELECT (n + 1)::INT AS run_id, TIMESTAMP '2024-07-01' + to_months(6 * n::INT) AS run_time
FROM range(4) t(n)
