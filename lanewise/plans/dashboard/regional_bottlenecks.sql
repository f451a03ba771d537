WITH lanes AS (
    SELECT
        dest_region,
        carrier_name,
        count(order_id) AS order_volume,
        round(100 * sum(actual_days) / count(actual_days)) / 100 AS avg_lead_days,
        round(10000 * count(*) FILTER (sla_flag = 'Atrasado') / nullif(order_volume, 0)) / 100
            AS late_rate_pct,
        sum(shipping_cost) AS total_shipping_cost
    FROM fact
    JOIN carrier_master USING (carrier_id)
    GROUP BY dest_region, carrier_name
)
SELECT
    row_number() OVER (
        ORDER BY late_rate_pct DESC NULLS FIRST, dest_region NULLS LAST, carrier_name NULLS LAST
    ) AS position,
    *
FROM lanes
