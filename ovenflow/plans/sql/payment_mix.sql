SELECT
  payment_method,
  CAST(sum(total_revenue) AS DECIMAL(30, 2)) AS total_revenue,
  CAST(sum(total_orders) AS BIGINT) AS total_orders
FROM daily_sales_by_franchise
GROUP BY payment_method
ORDER BY total_revenue DESC, payment_method ASC NULLS LAST
