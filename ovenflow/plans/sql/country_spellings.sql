SELECT source, raw_country, CASE WHEN raw_country IS NULL THEN NULL WHEN upper(trim(raw_country, ' ')) IN ('US', 'USA', 'U.S.', 'UNITED STATES') THEN 'USA' ELSE array_to_string(list_transform(string_split(lower(trim(raw_country, ' ')), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') END AS country, row_count
FROM (
  SELECT 'franchises' AS source, country AS raw_country, count(*) AS row_count FROM sales_franchises GROUP BY country
  UNION ALL
  SELECT 'customers' AS source, country AS raw_country, count(*) AS row_count FROM sales_customers GROUP BY country
)
