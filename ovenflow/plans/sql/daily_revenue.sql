SELECT
  sale_date,
  CAST(sum(total_revenue) AS DECIMAL(30, 2)) AS total_revenue,
  CAST(sum(total_orders) AS BIGINT) AS total_orders
FROM daily_sales_by_franchise
GROUP BY sale_date
ORDER BY sale_date ASC NULLS FIRST
