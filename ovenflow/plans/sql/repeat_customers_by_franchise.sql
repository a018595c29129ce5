SELECT
  franchise_id,
  count(*) AS buying_customers,
  count(*) FILTER (WHERE orders >= 2) AS repeat_customers,
  CAST(CAST((2 * 10000 * count(*) FILTER (WHERE orders >= 2) + count(*)) // (2 * count(*)) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(27, 2)) AS repeat_pct
FROM (
  SELECT franchise_id, customer_id, count(*) AS orders
  FROM silver_transactions
  WHERE customer_id IS NOT NULL
  GROUP BY franchise_id, customer_id
)
GROUP BY franchise_id
