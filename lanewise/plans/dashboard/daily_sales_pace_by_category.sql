WITH days AS (
    SELECT category, order_date, sum(sales_amount) AS amount FROM calendar_fact GROUP BY ALL
),
shown AS (
    SELECT date, (date - INTERVAL 1 YEAR)::DATE AS earlier
    FROM calendar
    WHERE date BETWEEN DATE '2025-02-01' AND DATE '2026-06-30'
)
SELECT
    category,
    date,
    sum(amount) FILTER (order_date = date) AS sales,
    sum(amount) FILTER (order_date = earlier) AS sales_sply,
    sum(amount) FILTER (order_date <= date AND year(order_date) = year(date)) AS sales_ytd,
    sum(amount) FILTER (order_date <= earlier AND year(order_date) = year(earlier))
        AS sales_ytd_sply
FROM days, shown
GROUP BY category, date
