SELECT 'franchise' AS kind, franchise_id AS ref_id, count(*) AS total_orders,
       CAST(sum(total_price) AS DECIMAL(20, 2)) AS total_revenue
FROM silver_transactions t
WHERE NOT EXISTS (SELECT 1 FROM sales_franchises f WHERE f.franchiseID = t.franchise_id)
GROUP BY franchise_id
UNION ALL
SELECT 'customer' AS kind, customer_id AS ref_id, count(*) AS total_orders,
       CAST(sum(total_price) AS DECIMAL(20, 2)) AS total_revenue
FROM silver_transactions t
WHERE NOT EXISTS (SELECT 1 FROM sales_customers c WHERE c.customerID = t.customer_id)
GROUP BY customer_id
