SELECT
    category,
    month_start,
    row_number() OVER (PARTITION BY category, month_start ORDER BY margin, ingest_seq) AS position,
    order_id, product_id, sales_amount, shipping_cost, margin,
    sales_amount >= product_cost AS caused_by_freight
FROM wide_fact
WHERE margin < 0
QUALIFY position <= 10
