SELECT franchise_name, city, country, latitude, longitude, total_revenue, total_orders
FROM franchise_performance
ORDER BY total_revenue DESC, franchise_id ASC NULLS LAST, franchise_name ASC NULLS LAST, city ASC NULLS LAST, country ASC NULLS LAST, latitude ASC NULLS LAST, longitude ASC NULLS LAST
