SELECT
  product,
  transaction_year_month AS year_month,
  count(*) AS total_orders,
  CAST(sum(quantity) AS BIGINT) AS total_units,
  CAST(sum(total_price) AS DECIMAL(20, 2)) AS total_revenue,
  min(unit_price) AS min_unit_price,
  max(unit_price) AS max_unit_price,
  count(DISTINCT unit_price) AS distinct_unit_prices
FROM silver_transactions
GROUP BY product, transaction_year_month
