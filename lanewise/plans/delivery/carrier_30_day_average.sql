SELECT
    days.carrier_id,
    days.order_date,
    count(*) AS window_orders,
    avg(actual_days) AS avg_actual_days,
    coalesce(avg(on_time::INTEGER) FILTER (delivered), 0) AS otdr
FROM (SELECT DISTINCT carrier_id, order_date FROM fact) AS days
JOIN fact
    ON fact.carrier_id IS NOT DISTINCT FROM days.carrier_id
    AND fact.order_date BETWEEN days.order_date - 29 AND days.order_date
GROUP BY days.carrier_id, days.order_date
