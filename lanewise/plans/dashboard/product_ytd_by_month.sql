WITH in_view AS (
    SELECT *, month_start <= date AND year(month_start) = year(date) AS ytd
    FROM calendar_fact, calendar
    WHERE day(date) = 1
)
SELECT
    product_id,
    date AS month_start,
    sum(sales_amount) FILTER (ytd) AS sales_ytd,
    sum(margin) FILTER (ytd) AS margin_ytd
FROM in_view
GROUP BY product_id, date
