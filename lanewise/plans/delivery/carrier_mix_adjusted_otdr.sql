WITH deliveries AS (
    SELECT
        *,
        avg(on_time::INTEGER) OVER (PARTITION BY dest_region, category, subcategory, month_start)
            AS usual_rate
    FROM wide_fact
    WHERE delivered
)
SELECT
    carrier_id,
    count(*) AS delivered_orders,
    avg(on_time::INTEGER) AS otdr,
    avg(usual_rate) AS expected_otdr,
    otdr / nullif(expected_otdr, 0) AS performance_index
FROM deliveries
GROUP BY carrier_id
