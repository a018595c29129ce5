SELECT
  k.franchise_id,
  coalesce(s.orders, 0) AS reported_orders,
  coalesce(s.revenue, 0) AS reported_revenue,
  d.orders AS true_orders,
  d.revenue AS true_revenue,
  k.orders - d.orders AS redelivered_orders,
  k.revenue - d.revenue AS redelivered_revenue,
  s.orders - k.orders AS multiplied_orders,
  s.revenue - k.revenue AS multiplied_revenue
FROM (SELECT franchiseID AS franchise_id, count(*) AS orders, CAST(sum(price) AS DECIMAL(20, 2)) AS revenue FROM kept_sales GROUP BY 1) k
JOIN (SELECT franchiseID AS franchise_id, count(*) AS orders, CAST(sum(price) AS DECIMAL(20, 2)) AS revenue
      FROM (SELECT DISTINCT * FROM kept_sales) GROUP BY 1) d ON k.franchise_id IS NOT DISTINCT FROM d.franchise_id
LEFT JOIN (SELECT franchise_id, count(*) AS orders, CAST(sum(total_price) AS DECIMAL(20, 2)) AS revenue FROM silver_transactions GROUP BY 1) s
  ON k.franchise_id IS NOT DISTINCT FROM s.franchise_id
