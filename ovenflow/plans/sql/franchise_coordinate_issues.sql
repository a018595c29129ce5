SELECT DISTINCT
  franchise_id, franchise_name, latitude, longitude,
  CASE
    WHEN latitude IS NULL OR longitude IS NULL THEN 'missing'
    WHEN NOT (latitude BETWEEN -90 AND 90) AND NOT (longitude BETWEEN -180 AND 180) THEN 'both'
    WHEN NOT (latitude BETWEEN -90 AND 90) THEN 'latitude'
    ELSE 'longitude'
  END AS issue
FROM silver_franchises
WHERE NOT coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180, false)
