SELECT
  *,
  CAST(dense_rank() OVER (ORDER BY total_revenue DESC) AS INTEGER) AS revenue_rank
FROM (
  SELECT
    franchise_id,
    franchise_name,
    franchise_city AS city,
    franchise_country AS country,
    franchise_latitude AS latitude,
    franchise_longitude AS longitude,
    count(*) AS total_orders,
    count(DISTINCT customer_id) AS unique_customers,
    CAST(sum(quantity) AS BIGINT) AS total_units,
    CAST(sum(total_price) AS DECIMAL(20, 2)) AS total_revenue,
    CAST(CAST(((2 * CAST(sum(total_price * 100) AS HUGEINT) * 10000 + count(*)) // (2 * count(*)) * 2 + 10000) // 20000 AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(11, 2)) AS avg_ticket,
    min(transaction_date) AS first_sale_date,
    max(transaction_date) AS last_sale_date
  FROM silver_transactions
  GROUP BY ALL
)
