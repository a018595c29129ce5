SELECT
  franchise_country AS country,
  payment_method,
  count(*) AS total_orders,
  CAST(sum(total_price) AS DECIMAL(20, 2)) AS total_revenue
FROM silver_transactions
GROUP BY franchise_country, payment_method
