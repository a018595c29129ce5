SELECT
  *,
  CAST(dense_rank() OVER (ORDER BY total_revenue DESC) AS INTEGER) AS revenue_rank
FROM (
  SELECT
    customer_id,
    customer_name,
    customer_country AS country,
    customer_gender AS gender,
    count(*) AS total_orders,
    count(DISTINCT franchise_id) AS franchises_visited,
    count(DISTINCT product) AS distinct_products,
    CAST(sum(quantity) AS BIGINT) AS total_units,
    CAST(sum(total_price) AS DECIMAL(20, 2)) AS total_revenue,
    CAST(CAST(((2 * CAST(sum(total_price * 100) AS HUGEINT) * 10000 + count(*)) // (2 * count(*)) * 2 + 10000) // 20000 AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(11, 2)) AS avg_ticket,
    min(transaction_date) AS first_purchase_date,
    max(transaction_date) AS last_purchase_date
  FROM silver_transactions
  GROUP BY ALL
)
