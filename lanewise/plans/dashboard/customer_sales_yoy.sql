SELECT
    customer_id,
    year,
    segment,
    sum(sales_amount) FILTER (year(order_date) = year) AS sales,
    sum(sales_amount) FILTER (year(order_date) = year - 1) AS sales_sply,
    coalesce((coalesce(sales, 0) - sales_sply) / sales_sply, 0) AS sales_yoy
FROM calendar_fact, (SELECT DISTINCT year(date)::INTEGER AS year FROM calendar)
GROUP BY customer_id, year, segment
