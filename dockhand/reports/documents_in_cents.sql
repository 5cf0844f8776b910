-- Going through text takes an amount at its printed value: 1.005 is 1.01.
SELECT *, total_amount::VARCHAR::DECIMAL(28, 2) AS money, floor(amount * 100 + 0.5)::BIGINT AS cents
FROM ({{current_documents}})
