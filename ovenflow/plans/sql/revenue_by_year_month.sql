SELECT
  transaction_year_month AS year_month,
  count(*) AS total_orders,
  CAST(sum(quantity) AS BIGINT) AS total_units,
  CAST(sum(total_price) AS DECIMAL(20, 2)) AS total_revenue,
  count(DISTINCT customer_id) AS unique_customers
FROM silver_transactions
GROUP BY transaction_year_month
ORDER BY year_month ASC NULLS FIRST
