WITH first_orders AS (
    SELECT segment, sla_flag, order_date, lead(order_date) OVER in_time - order_date AS gap
    FROM wide_fact
    WHERE customer_id IS NOT NULL
    WINDOW in_time AS (PARTITION BY customer_id ORDER BY order_date, order_id NULLS LAST)
    QUALIFY row_number() OVER in_time = 1
)
SELECT
    segment,
    sla_flag,
    count(*) AS customers,
    count(*) FILTER (gap <= 90) AS returned_customers,
    returned_customers / customers AS return_rate,
    avg(gap) FILTER (gap <= 90) AS avg_days_to_return
FROM first_orders
WHERE order_date <= DATE '2026-04-01'
GROUP BY segment, sla_flag
