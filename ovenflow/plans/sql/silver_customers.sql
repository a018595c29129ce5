SELECT
  customerID AS customer_id,
  trim(first_name, ' ') AS first_name,
  trim(last_name, ' ') AS last_name,
  concat_ws(' ', trim(first_name, ' '), trim(last_name, ' ')) AS customer_name,
  lower(trim(email_address, ' ')) AS email_address,
  trim(phone_number, ' ') AS phone_number,
  trim(city, ' ') AS city,
  trim(state, ' ') AS state,
  CASE WHEN country IS NULL THEN NULL WHEN upper(trim(country, ' ')) IN ('US', 'USA', 'U.S.', 'UNITED STATES') THEN 'USA' ELSE array_to_string(list_transform(string_split(lower(trim(country, ' ')), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') END AS country,
  trim(continent, ' ') AS continent,
  CAST(postal_zip_code AS VARCHAR) AS postal_zip_code,
  trim(gender, ' ') AS gender
FROM sales_customers
WHERE customerID IS NOT NULL
