SELECT
    carrier_name,
    count(order_id) AS total_orders,
    count(*) FILTER (delivered) AS delivered_orders,
    count(*) FILTER (sla_flag = 'A Tiempo') AS on_time_orders,
    count(*) FILTER (sla_flag = 'Atrasado') AS late_orders,
    -- Dividing last keeps a tie at exactly one half, where round() goes away from zero.
    round(10000 * on_time_orders / nullif(delivered_orders, 0)) / 100 AS otdr_pct,
    round(100 * sum(actual_days) / count(actual_days)) / 100 AS avg_actual_days,
    round(100 * sum(promised_days) / count(promised_days)) / 100 AS avg_promised_days,
    sum(margin) AS total_margin
FROM fact
JOIN carrier_master USING (carrier_id)
GROUP BY carrier_name
