SELECT
    order_id, customer_id, product_id, carrier_id, dest_region,
    order_date, promised_date, delivered_date, status, sla_flag,
    sales_amount, shipping_cost, product_cost, margin, actual_days, promised_days,
    row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id NULLS LAST)
        AS purchase_seq,
    round(100 * sum(actual_days) OVER recent / count(actual_days) OVER recent) / 100
        AS moving_avg_days
FROM fact
WINDOW recent AS (
    PARTITION BY carrier_id ORDER BY order_date, order_id NULLS LAST ROWS 29 PRECEDING
)
