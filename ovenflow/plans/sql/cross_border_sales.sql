SELECT
  customer_country,
  franchise_country,
  count(*) AS total_orders,
  CAST(sum(total_price) AS DECIMAL(20, 2)) AS total_revenue,
  count(DISTINCT customer_id) AS buying_customers
FROM silver_transactions
WHERE customer_country IS NOT NULL AND franchise_country IS NOT NULL
  AND customer_country <> franchise_country
GROUP BY customer_country, franchise_country
