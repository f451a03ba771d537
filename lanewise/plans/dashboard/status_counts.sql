SELECT
    carrier_id,
    status,
    count(order_id) AS total_orders,
    count(*) FILTER (delivered) AS delivered_orders,
    count(*) FILTER (sla_flag = 'A Tiempo') AS on_time_orders,
    count(*) FILTER (sla_flag = 'Atrasado') AS late_orders
FROM fact
GROUP BY carrier_id, status
