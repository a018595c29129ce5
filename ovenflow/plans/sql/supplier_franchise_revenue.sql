SELECT s.supplier_id, n.supplier_name, n.ingredient, count(DISTINCT s.franchise_id) AS franchises,
       CAST(sum(r.revenue) AS DECIMAL(20, 2)) AS total_revenue
FROM (
  SELECT DISTINCT supplierID AS supplier_id, franchiseID AS franchise_id
  FROM sales_franchises WHERE franchiseID IS NOT NULL AND supplierID IS NOT NULL
) s
LEFT JOIN (
  SELECT franchise_id, sum(total_price) AS revenue FROM silver_transactions GROUP BY franchise_id
) r ON s.franchise_id = r.franchise_id
LEFT JOIN (
  SELECT supplierID AS supplier_id, min(trim(name, ' ')) AS supplier_name, min(ingredient) AS ingredient
  FROM sales_suppliers GROUP BY supplierID
) n ON s.supplier_id = n.supplier_id
GROUP BY s.supplier_id, n.supplier_name, n.ingredient
