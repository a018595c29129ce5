SELECT
  franchiseID AS franchise_id,
  count(*) AS total_rows,
  count(*) FILTER (WHERE review IS NULL) AS null_text,
  count(*) FILTER (WHERE review IS NOT NULL AND length(trim(review, ' ')) = 0) AS empty_text,
  count(*) FILTER (WHERE review IS NOT NULL AND length(trim(review, ' ')) > 0) AS scored_rows,
  count(*) FILTER (WHERE length(review) > 2000) AS long_text
FROM media_customer_reviews
GROUP BY franchiseID
