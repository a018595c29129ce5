SELECT
  t.transactionID AS transaction_id,
  t.customerID AS customer_id,
  t.franchiseID AS franchise_id,
  t.dateTime AS transaction_ts,
  CAST(timezone('UTC', t.dateTime) AS DATE) AS transaction_date,
  CAST(year(CAST(timezone('UTC', t.dateTime) AS DATE)) AS INTEGER) AS transaction_year,
  CAST(month(CAST(timezone('UTC', t.dateTime) AS DATE)) AS INTEGER) AS transaction_month,
  CAST(day(CAST(timezone('UTC', t.dateTime) AS DATE)) AS INTEGER) AS transaction_day,
  strftime(CAST(timezone('UTC', t.dateTime) AS DATE), '%Y-%m') AS transaction_year_month,
  dayname(CAST(timezone('UTC', t.dateTime) AS DATE)) AS transaction_day_of_week,
  trim(t.product, ' ') AS product,
  CAST(t.quantity AS INTEGER) AS quantity,
  CAST(CAST(t.unitPrice AS VARCHAR) AS DECIMAL(10, 2)) AS unit_price,
  CAST(CAST(t.totalPrice AS VARCHAR) AS DECIMAL(10, 2)) AS total_price,
  lower(trim(t.paymentMethod, ' ')) AS payment_method,
  f.franchise_name,
  f.city AS franchise_city,
  f.country AS franchise_country,
  f.latitude AS franchise_latitude,
  f.longitude AS franchise_longitude,
  c.customer_name,
  c.country AS customer_country,
  c.gender AS customer_gender
FROM sales_transactions t
LEFT JOIN silver_franchises f ON t.franchiseID = f.franchise_id
LEFT JOIN silver_customers c ON t.customerID = c.customer_id
WHERE t.transactionID IS NOT NULL
  AND t.quantity > 0
  AND CAST(CAST(t.totalPrice AS VARCHAR) AS DECIMAL(10, 2)) > 0
