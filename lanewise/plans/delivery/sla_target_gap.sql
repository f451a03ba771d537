SELECT
    dest_region,
    carrier_name,
    count(*) FILTER (delivered) AS delivered_orders,
    count(*) FILTER (on_time) AS on_time_orders,
    coalesce(on_time_orders / nullif(delivered_orders, 0), 0) AS otdr,
    otdr - 0.9 AS target_gap,
    10 * on_time_orders < 9 * delivered_orders AS breach
FROM wide_fact
GROUP BY dest_region, carrier_name
