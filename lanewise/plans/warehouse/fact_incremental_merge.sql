WITH merged AS (
    SELECT DISTINCT ON (order_id) * FROM records WHERE is_valid
    ORDER BY order_date, from_batch, ingest_seq
)
SELECT
    order_id, from_batch, customer_id, carrier_id, order_date, sales_amount, actual_days,
    row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id NULLS LAST)
        AS purchase_seq,
    round(100 * sum(actual_days) OVER recent / count(actual_days) OVER recent) / 100
        AS moving_avg_days
FROM merged
WINDOW recent AS (
    PARTITION BY carrier_id ORDER BY order_date, order_id NULLS LAST ROWS 29 PRECEDING
)
