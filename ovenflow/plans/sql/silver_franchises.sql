SELECT
  franchiseID AS franchise_id,
  supplierID AS supplier_id,
  trim(name, ' ') AS franchise_name,
  trim(city, ' ') AS city,
  trim(district, ' ') AS district,
  zipcode,
  CASE WHEN country IS NULL THEN NULL WHEN upper(trim(country, ' ')) IN ('US', 'USA', 'U.S.', 'UNITED STATES') THEN 'USA' ELSE array_to_string(list_transform(string_split(lower(trim(country, ' ')), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') END AS country,
  trim(size, ' ') AS franchise_size,
  latitude,
  longitude
FROM sales_franchises
WHERE franchiseID IS NOT NULL
