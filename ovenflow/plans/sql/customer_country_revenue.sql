SELECT
  customer_country,
  count(DISTINCT customer_id) AS buying_customers,
  count(*) AS total_orders,
  CAST(sum(total_price) AS DECIMAL(20, 2)) AS total_revenue,
  CAST(CAST((2 * 10000 * CAST(sum(total_price * 100) AS HUGEINT)
        + CAST(sum(sum(total_price * 100)) OVER () AS HUGEINT))
       // (2 * CAST(sum(sum(total_price * 100)) OVER () AS HUGEINT)) AS DECIMAL(18, 0)) * 0.01
   AS DECIMAL(27, 2)) AS revenue_pct
FROM silver_transactions
GROUP BY customer_country
