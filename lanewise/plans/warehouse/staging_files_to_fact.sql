WITH exported AS (
    SELECT * REPLACE (
        nullif(order_id, '') AS order_id,
        nullif(customer_id, '') AS customer_id,
        nullif(product_id, '') AS product_id,
        nullif(carrier_id, '') AS carrier_id,
        nullif(dest_region, '') AS dest_region,
        nullif(status, '') AS status
    )
    FROM records
    WHERE is_valid AND NOT from_batch
),
lowest AS (
    SELECT DISTINCT ON (order_id) *
    FROM exported
    ORDER BY
        order_date, customer_id, product_id, carrier_id, dest_region, sales_amount, shipping_cost,
        product_cost, promised_date, delivered_date, status
)
SELECT
    order_id, customer_id, product_id, carrier_id, dest_region,
    order_date, promised_date, delivered_date, coalesce(status, 'Desconocido') AS status, sla_flag,
    sales_amount, shipping_cost, product_cost, margin, actual_days, promised_days,
    row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id NULLS LAST)
        AS purchase_seq,
    round(100 * sum(actual_days) OVER recent / count(actual_days) OVER recent) / 100
        AS moving_avg_days
FROM lowest
WINDOW recent AS (
    PARTITION BY carrier_id ORDER BY order_date, order_id NULLS LAST ROWS 29 PRECEDING
)
