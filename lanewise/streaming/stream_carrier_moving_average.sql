SELECT
    carrier_id,
    order_date,
    count(*) OVER recent AS window_orders,
    round(100 * sum(actual_days) OVER recent / count(actual_days) OVER recent) / 100
        AS moving_avg_days
FROM fact
WINDOW recent AS (
    PARTITION BY carrier_id ORDER BY order_date, order_id NULLS LAST ROWS 29 PRECEDING
)
QUALIFY
    row_number() OVER (PARTITION BY carrier_id, order_date ORDER BY order_id DESC NULLS FIRST) = 1
