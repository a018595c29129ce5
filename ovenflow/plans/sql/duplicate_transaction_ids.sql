SELECT
  transactionID AS transaction_id,
  count(*) AS row_count,
  count(DISTINCT (customerID, franchiseID, dateTime, product, quantity, unitPrice, totalPrice, paymentMethod, cardNumber)) AS distinct_rows
FROM sales_transactions
WHERE transactionID IS NOT NULL
GROUP BY transactionID
HAVING count(*) >= 2
