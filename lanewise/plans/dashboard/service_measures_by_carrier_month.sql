SELECT
    carrier_name,
    month_start,
    count(*) AS total_orders,
    count(*) FILTER (delivered) AS delivered_orders,
    count(*) FILTER (on_time) AS on_time_orders,
    count(*) FILTER (late) AS late_orders,
    coalesce(on_time_orders / nullif(delivered_orders, 0), 0) AS otdr,
    avg(cancelled::INTEGER) AS cancellation_rate
FROM wide_fact
GROUP BY carrier_name, month_start
