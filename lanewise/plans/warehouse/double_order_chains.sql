WITH spaced AS (
    SELECT
        *,
        order_date - lag(order_date) OVER (
            PARTITION BY customer_id, product_id, sales_amount ORDER BY order_date, ingest_seq
        ) AS gap
    FROM fact
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
),
chained AS (
    SELECT
        *,
        count(*) FILTER (gap > 1) OVER (
            PARTITION BY customer_id, product_id, sales_amount ORDER BY order_date, ingest_seq
        ) AS chain
    FROM spaced
)
SELECT
    order_id, customer_id, product_id, order_date, sales_amount,
    first_value(order_id) OVER (whole ORDER BY order_date, ingest_seq) AS first_order_id,
    row_number() OVER (whole ORDER BY order_date, ingest_seq) AS chain_position,
    count(*) OVER whole AS chain_orders
FROM chained
WINDOW whole AS (PARTITION BY customer_id, product_id, sales_amount, chain)
QUALIFY chain_orders > 1
