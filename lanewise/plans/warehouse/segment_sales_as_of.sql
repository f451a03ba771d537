WITH assigned AS (
    SELECT DISTINCT ON (order_id)
        CASE WHEN update_seq IS NULL THEN orders.segment ELSE updates.segment END AS segment,
        month_start,
        sales_amount,
        margin
    FROM wide_fact AS orders
    LEFT JOIN customer_updates AS updates
        ON updates.customer_id = orders.customer_id AND effective_date <= order_date
    ORDER BY effective_date DESC, update_seq DESC
)
SELECT
    segment,
    month_start,
    count(*) AS total_orders,
    sum(sales_amount) AS total_sales,
    sum(margin) AS operating_margin
FROM assigned
GROUP BY segment, month_start
