SELECT *, CAST(CAST(totalPrice AS VARCHAR) AS DECIMAL(10, 2)) AS price
FROM sales_transactions
WHERE transactionID IS NOT NULL AND quantity > 0 AND CAST(CAST(totalPrice AS VARCHAR) AS DECIMAL(10, 2)) > 0
