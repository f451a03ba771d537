WITH charged AS (
    SELECT
        order_id,
        carrier_id,
        shipping_cost,
        count(*) OVER peers AS peer_orders,
        quantile_disc(shipping_cost, 0.5) OVER peers AS median_cost
    FROM wide_fact
    WHERE shipping_cost > 0
    WINDOW peers AS (PARTITION BY carrier_id, dest_region, category, subcategory)
)
SELECT *, (shipping_cost - median_cost)::DECIMAL(18, 2) AS excess_cost
FROM charged
WHERE shipping_cost > 3 * median_cost::DECIMAL(38, 2)
