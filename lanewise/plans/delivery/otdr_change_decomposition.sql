WITH lanes AS (
    SELECT
        dest_region,
        carrier_id,
        count(*) FILTER (year(order_date) = 2024) AS before,
        count(*) FILTER (year(order_date) = 2025) AS after,
        coalesce(avg(on_time::INTEGER) FILTER (year(order_date) = 2024), 0) AS otdr_2024,
        coalesce(avg(on_time::INTEGER) FILTER (year(order_date) = 2025), 0) AS otdr_2025
    FROM fact
    WHERE delivered AND year(order_date) IN (2024, 2025)
    GROUP BY dest_region, carrier_id
)
SELECT
    dest_region,
    carrier_id,
    coalesce(before / nullif(sum(before) OVER (), 0), 0) AS share_2024,
    coalesce(after / nullif(sum(after) OVER (), 0), 0) AS share_2025,
    otdr_2024,
    otdr_2025,
    (otdr_2025 - otdr_2024) * (share_2024 + share_2025) / 2 AS rate_effect,
    (share_2025 - share_2024) * (otdr_2024 + otdr_2025) / 2 AS mix_effect
FROM lanes
