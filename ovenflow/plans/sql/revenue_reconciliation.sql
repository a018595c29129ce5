SELECT mart, (SELECT CAST(sum(total_price) AS DECIMAL(30, 2)) FROM silver_transactions) AS expected,
       actual, actual IS NOT DISTINCT FROM (SELECT CAST(sum(total_price) AS DECIMAL(30, 2)) FROM silver_transactions) AS ok
FROM (
  SELECT 'daily_sales_by_franchise' AS mart, CAST(sum(total_revenue) AS DECIMAL(30, 2)) AS actual FROM daily_sales_by_franchise
  UNION ALL SELECT 'sales_by_product', CAST(sum(total_revenue) AS DECIMAL(30, 2)) FROM sales_by_product
  UNION ALL SELECT 'franchise_performance', CAST(sum(total_revenue) AS DECIMAL(30, 2)) FROM franchise_performance
  UNION ALL SELECT 'sales_by_country', CAST(sum(total_revenue) AS DECIMAL(30, 2)) FROM sales_by_country
  UNION ALL SELECT 'top_customers', CAST(sum(total_revenue) AS DECIMAL(30, 2)) FROM top_customers
)
