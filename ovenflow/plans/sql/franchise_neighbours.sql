SELECT
  n.franchise_id,
  n.neighbour_id,
  n.metres / 1000 AS distance_km,
  count(DISTINCT s.customer_id) AS customers,
  count(DISTINCT CASE WHEN o.customer_id IS NOT NULL THEN s.customer_id END) AS shared_customers,
  CAST(CASE WHEN count(DISTINCT s.customer_id) > 0 THEN
    ((20000 * count(DISTINCT CASE WHEN o.customer_id IS NOT NULL THEN s.customer_id END) + count(DISTINCT s.customer_id))
      // (2 * count(DISTINCT s.customer_id))) / 100 END AS DECIMAL(27, 2)) AS shared_pct
FROM (
  SELECT franchise_id, min(neighbour_id) AS neighbour_id, arg_min(metres, neighbour_id) AS metres
  FROM (SELECT *, min(metres) OVER (PARTITION BY franchise_id) AS nearest FROM shop_distances)
  WHERE metres <= nearest + 1
  GROUP BY franchise_id
) n
LEFT JOIN (SELECT DISTINCT franchise_id, customer_id FROM silver_transactions WHERE customer_id IS NOT NULL) s ON s.franchise_id = n.franchise_id
LEFT JOIN (SELECT DISTINCT franchise_id, customer_id FROM silver_transactions WHERE customer_id IS NOT NULL) o
  ON o.franchise_id = n.neighbour_id AND o.customer_id = s.customer_id
GROUP BY ALL
