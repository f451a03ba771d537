WITH breaches AS (
    SELECT
        dest_region,
        carrier_id,
        month_start,
        count(*) AS deliveries,
        count(*) FILTER (on_time) AS kept,
        lag(month_start) OVER (PARTITION BY dest_region, carrier_id ORDER BY month_start)
            AS previous
    FROM fact
    WHERE delivered
    GROUP BY dest_region, carrier_id, month_start
    HAVING 10 * kept < 9 * deliveries
),
streaks AS (
    SELECT
        *,
        max(month_start) FILTER (previous IS DISTINCT FROM month_start - INTERVAL 1 MONTH)
            OVER (PARTITION BY dest_region, carrier_id ORDER BY month_start) AS first_month
    FROM breaches
)
SELECT
    dest_region,
    carrier_id,
    first_month,
    max(month_start) AS last_month,
    count(*)::INTEGER AS months,
    sum(deliveries)::BIGINT AS delivered_orders,
    sum(kept) / sum(deliveries) AS otdr
FROM streaks
GROUP BY dest_region, carrier_id, first_month
