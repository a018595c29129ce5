WITH days AS (
    SELECT CAST(delivered_at AS TIMESTAMP)::DATE AS arrival_date, CAST("dateTime" AS TIMESTAMP)::DATE AS sale_date
    FROM sales_deliveries
),
marked AS (
    SELECT *, CASE WHEN sale_date < arrival_date THEN sale_date END AS late_date FROM days
)
SELECT
    arrival_date,
    count(*) AS deliveries,
    count(late_date) AS late_sales,
    count(DISTINCT late_date) AS changed_days,
    min(late_date) AS oldest_sale_date,
    CAST(max(arrival_date - late_date) AS INTEGER) AS max_days_late,
    avg(arrival_date - late_date) AS avg_days_late
FROM marked
GROUP BY arrival_date
