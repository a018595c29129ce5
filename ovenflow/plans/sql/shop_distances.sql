SELECT
  franchise_id,
  neighbour_id,
  CASE WHEN min(metres) < 1 THEN 0 ELSE min(metres) END AS metres
FROM (
  SELECT a.franchise_id, b.franchise_id AS neighbour_id,
    2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
      + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS metres
  FROM silver_franchises a JOIN silver_franchises b ON a.franchise_id <> b.franchise_id
  WHERE a.latitude BETWEEN -90 AND 90 AND a.longitude BETWEEN -180 AND 180
    AND b.latitude BETWEEN -90 AND 90 AND b.longitude BETWEEN -180 AND 180
)
GROUP BY ALL
