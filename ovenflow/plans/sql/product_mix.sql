SELECT
  product, total_revenue, total_units, total_orders, avg_ticket,
  CAST(revenue_pct / 100 AS DECIMAL(31, 6)) AS revenue_share
FROM sales_by_product
ORDER BY total_revenue DESC, product ASC NULLS LAST
