WITH arrivals AS (
    SELECT
        month_start,
        sales_amount,
        (received_at::DATE - last_day(order_date))::INTEGER AS days_after,
        count(*) OVER (PARTITION BY month_start ORDER BY received_at::DATE) AS arrived,
        count(*) OVER (PARTITION BY month_start) AS expected
    FROM fact
)
SELECT
    month_start,
    count(*) AS total_orders,
    sum(sales_amount) AS total_sales,
    count(*) FILTER (days_after > 0) AS orders_after_close,
    coalesce(sum(sales_amount) FILTER (days_after > 0), 0) AS sales_after_close,
    min(days_after) FILTER (100 * arrived >= 99 * expected) AS days_to_99_pct
FROM arrivals
GROUP BY month_start
