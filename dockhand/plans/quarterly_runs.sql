SELECT (n + 1)::INT AS run_id, TIMESTAMP '2024-01-01' + to_months(3 * n::INT) AS run_time
FROM range(9) t(n)
