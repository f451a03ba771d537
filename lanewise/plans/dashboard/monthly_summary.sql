SELECT
    year(month_start)::INTEGER AS year,
    month(month_start)::INTEGER AS month,
    sum(sales_amount) AS sales,
    sum(margin) AS margin,
    count(order_id) AS order_count
FROM fact
GROUP BY month_start
