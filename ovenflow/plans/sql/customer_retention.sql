SELECT
  strftime(c.cohort, '%Y-%m') AS cohort_month,
  CAST(date_diff('month', c.cohort, m.month) AS INTEGER) AS months_since,
  any_value(c.customers) AS cohort_customers,
  count(DISTINCT m.customer_id) AS active_customers,
  CAST(((20000 * count(DISTINCT m.customer_id) + any_value(c.customers)) // (2 * any_value(c.customers))) / 100 AS DECIMAL(27, 2)) AS retention_pct,
  CAST(sum(m.total_price) AS DECIMAL(20, 2)) AS total_revenue
FROM (SELECT customer_id, total_price, date_trunc('month', transaction_date) AS month
      FROM silver_transactions WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL) m
JOIN (SELECT customer_id, cohort, count(*) OVER (PARTITION BY cohort) AS customers
      FROM (SELECT customer_id, date_trunc('month', min(transaction_date)) AS cohort
            FROM silver_transactions WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1)) c
  USING (customer_id)
GROUP BY c.cohort, m.month
