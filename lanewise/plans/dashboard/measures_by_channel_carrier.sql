WITH both_channels AS (
    SELECT 'main' AS channel, * FROM fact
    UNION ALL
    (
        SELECT DISTINCT ON (order_id) 'csv', * FROM all_records
        WHERE feed = 'csv' AND is_valid
        ORDER BY order_date, ingest_seq
    )
)
SELECT
    channel,
    carrier_name,
    count(*) AS total_orders,
    count(*) FILTER (delivered) AS delivered_orders,
    count(*) FILTER (on_time) AS on_time_orders,
    count(*) FILTER (late) AS late_orders,
    coalesce(on_time_orders / nullif(delivered_orders, 0), 0) AS otdr,
    coalesce(avg(cancelled::INTEGER), 0) AS cancellation_rate,
    sum(sales_amount) AS total_sales,
    sum(product_cost) AS total_product_cost,
    sum(shipping_cost) AS total_shipping_cost,
    sum(margin) AS operating_margin,
    coalesce(operating_margin / total_sales, 0) AS margin_rate,
    coalesce(avg(sales_amount), 0) AS average_ticket,
    avg(actual_days) AS avg_delivery_days,
    avg(promised_days) AS avg_promised_days,
    avg(delay_days) FILTER (delay_days > 0) AS avg_delay_days
FROM both_channels
LEFT JOIN carrier_master USING (carrier_id)
GROUP BY channel, carrier_name
