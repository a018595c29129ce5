SELECT
  product,
  count(*) AS mismatch_rows,
  CAST(sum(quantity * unit_price) AS DECIMAL(31, 2)) AS list_value,
  CAST(sum(total_price) AS DECIMAL(20, 2)) AS charged,
  CAST(sum(total_price) - sum(quantity * unit_price) AS DECIMAL(32, 2)) AS difference
FROM silver_transactions
WHERE unit_price IS NOT NULL AND quantity * unit_price <> total_price
GROUP BY product
