SELECT
  transaction_date AS sale_date,
  transaction_year AS sale_year,
  transaction_month AS sale_month,
  transaction_day_of_week AS day_of_week,
  franchise_id,
  franchise_name,
  franchise_city AS city,
  franchise_country AS country,
  payment_method,
  count(*) AS total_orders,
  CAST(sum(quantity) AS BIGINT) AS total_units,
  CAST(sum(total_price) AS DECIMAL(20, 2)) AS total_revenue,
  CAST(CAST(((2 * CAST(sum(total_price * 100) AS HUGEINT) * 10000 + count(*)) // (2 * count(*)) * 2 + 10000) // 20000 AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(11, 2)) AS avg_ticket
FROM silver_transactions
GROUP BY ALL
