WITH reported AS (
    SELECT DISTINCT order_id, dest_region, carrier_id, promised_date, delivered_date
    FROM records
    WHERE NOT from_batch AND is_valid AND delivered AND delivered_date IS NOT NULL
)
SELECT
    delivered_date - days_back::INTEGER AS window_start,
    dest_region,
    carrier_id,
    count(*) AS deliveries,
    count(*) FILTER (delivered_date <= promised_date) AS on_time_deliveries,
    on_time_deliveries / deliveries AS otdr,
    10 * on_time_deliveries < 9 * deliveries AS alert
FROM reported, range(7) AS offsets (days_back)
GROUP BY window_start, dest_region, carrier_id
