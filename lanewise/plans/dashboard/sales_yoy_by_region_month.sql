WITH months AS (
    SELECT dest_region, month_start, sum(sales_amount) AS amount FROM calendar_fact GROUP BY ALL
)
SELECT
    dest_region,
    date AS month_start,
    sum(amount) FILTER (months.month_start = date) AS sales,
    sum(amount) FILTER (months.month_start = date - INTERVAL 1 YEAR) AS sales_sply,
    coalesce((coalesce(sales, 0) - sales_sply) / sales_sply, 0) AS sales_yoy
FROM months, calendar
WHERE day(date) = 1
GROUP BY dest_region, date
