SELECT
  CAST(sum(total_revenue) AS DECIMAL(30, 2)) AS total_revenue,
  CAST(sum(total_orders) AS BIGINT) AS total_orders,
  CAST(CAST((2 * CAST(sum(total_revenue * 100) AS HUGEINT) + sum(total_orders)) // (2 * sum(total_orders)) AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(31, 2)) AS avg_ticket,
  count(DISTINCT franchise_id) AS active_franchises
FROM daily_sales_by_franchise
