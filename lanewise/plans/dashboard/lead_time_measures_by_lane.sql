SELECT
    dest_region,
    carrier_id,
    count(*) AS total_orders,
    avg(actual_days) AS avg_delivery_days,
    avg(promised_days) AS avg_promised_days,
    avg(delay_days) FILTER (delay_days > 0) AS avg_delay_days
FROM fact
GROUP BY dest_region, carrier_id
