WITH customers AS (
    SELECT
        customer_id,
        count(*) AS total_orders,
        sum(sales_amount) AS total_sales,
        sum(margin) AS operating_margin,
        max(order_date) AS last_order_date,
        coalesce(avg(on_time::INTEGER) FILTER (delivered), 0) AS otdr
    FROM fact
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT
    customer_id,
    row_number() OVER by_sales AS position,
    * EXCLUDE (customer_id),
    sum(total_sales) OVER by_sales / sum(total_sales) OVER () AS cumulative_share
FROM customers
WINDOW by_sales AS (ORDER BY total_sales DESC, customer_id)
