WITH lanes AS (
    SELECT
        dest_region,
        carrier_id,
        count(*) AS deliveries,
        list(actual_days ORDER BY actual_days) AS days
    FROM fact
    WHERE delivered AND delivered_date IS NOT NULL
    GROUP BY dest_region, carrier_id
)
SELECT
    dest_region,
    carrier_id,
    deliveries,
    days[(50 * deliveries + 99) // 100] AS p50_days,
    days[(90 * deliveries + 99) // 100] AS p90_days,
    days[(99 * deliveries + 99) // 100] AS p99_days,
    days[deliveries] AS max_days
FROM lanes
