SELECT
  country, total_revenue, total_orders, active_franchises, avg_ticket,
  CAST(revenue_pct / 100 AS DECIMAL(31, 6)) AS revenue_share
FROM sales_by_country
ORDER BY total_revenue DESC, country ASC NULLS LAST
