SELECT
  franchise_country AS country,
  count(DISTINCT franchise_id) AS active_franchises,
  count(DISTINCT customer_id) AS unique_customers,
  count(*) AS total_orders,
  CAST(sum(quantity) AS BIGINT) AS total_units,
  CAST(sum(total_price) AS DECIMAL(20, 2)) AS total_revenue,
  CAST(CAST(((2 * CAST(sum(total_price * 100) AS HUGEINT) * 10000 + count(*)) // (2 * count(*)) * 2 + 10000) // 20000 AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(11, 2)) AS avg_ticket,
  CAST(CAST((2 * 10000 * CAST(sum(total_price * 100) AS HUGEINT) + CAST(sum(sum(total_price * 100)) OVER () AS HUGEINT)) // (2 * CAST(sum(sum(total_price * 100)) OVER () AS HUGEINT)) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(27, 2)) AS revenue_pct
FROM silver_transactions
GROUP BY franchise_country
