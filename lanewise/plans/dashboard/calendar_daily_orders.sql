SELECT
    date,
    year(date)::INTEGER AS year,
    quarter(date)::INTEGER AS quarter,
    month(date)::INTEGER AS month,
    monthname(date) AS month_name,
    week(date)::INTEGER AS iso_week,
    dayname(date) AS day_name,
    count(order_date) AS total_orders,
    sum(sales_amount) AS total_sales
FROM calendar
LEFT JOIN fact ON order_date = date
GROUP BY date
