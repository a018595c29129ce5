SELECT 'franchises' AS dimension, d.key_id, d.row_count, d.distinct_rows,
       (SELECT count(*) FROM sales_transactions s WHERE s.franchiseID = d.key_id) AS sales_rows
FROM (
  SELECT franchiseID AS key_id, count(*) AS row_count,
         count(DISTINCT (supplierID, name, city, district, zipcode, country, size, latitude, longitude)) AS distinct_rows
  FROM sales_franchises WHERE franchiseID IS NOT NULL GROUP BY franchiseID HAVING count(*) >= 2
) d
UNION ALL
SELECT 'customers' AS dimension, d.key_id, d.row_count, d.distinct_rows,
       (SELECT count(*) FROM sales_transactions s WHERE s.customerID = d.key_id) AS sales_rows
FROM (
  SELECT customerID AS key_id, count(*) AS row_count,
         count(DISTINCT (first_name, last_name, email_address, phone_number, address, city, state, country, continent, postal_zip_code, gender)) AS distinct_rows
  FROM sales_customers WHERE customerID IS NOT NULL GROUP BY customerID HAVING count(*) >= 2
) d
