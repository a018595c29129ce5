SELECT
  franchise_id,
  product,
  count(*) AS total_orders,
  CAST(sum(quantity) AS BIGINT) AS total_units,
  CAST(sum(total_price) AS DECIMAL(20, 2)) AS total_revenue,
  CAST(CAST((2 * 10000 * CAST(sum(total_price * 100) AS HUGEINT)
        + CAST(sum(sum(total_price * 100)) OVER (PARTITION BY franchise_id) AS HUGEINT))
       // (2 * CAST(sum(sum(total_price * 100)) OVER (PARTITION BY franchise_id) AS HUGEINT)) AS DECIMAL(18, 0)) * 0.01
   AS DECIMAL(27, 2)) AS pct_of_franchise
FROM silver_transactions
GROUP BY franchise_id, product
