SELECT franchise_name, city, country, total_revenue, total_orders, avg_ticket, revenue_rank
FROM franchise_performance
ORDER BY revenue_rank ASC, franchise_id ASC NULLS LAST, franchise_name ASC NULLS LAST, city ASC NULLS LAST, country ASC NULLS LAST, latitude ASC NULLS LAST, longitude ASC NULLS LAST
LIMIT 10
