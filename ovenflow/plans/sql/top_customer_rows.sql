SELECT customer_name, country, total_orders, total_revenue, avg_ticket, revenue_rank
FROM top_customers
ORDER BY revenue_rank ASC, customer_id ASC NULLS LAST, customer_name ASC NULLS LAST, country ASC NULLS LAST, gender ASC NULLS LAST
LIMIT 15
