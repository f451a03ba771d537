WITH lanes AS (
    SELECT dest_region, carrier_id, count(*) AS deliveries, avg(on_time::INTEGER) AS otdr
    FROM fact
    WHERE delivered
    GROUP BY dest_region, carrier_id
),
overall AS (
    SELECT count(*) AS all_deliveries, avg(on_time::INTEGER) AS current_otdr
    FROM fact
    WHERE delivered
)
SELECT
    giver.dest_region,
    giver.carrier_id AS source_carrier_id,
    taker.carrier_id AS target_carrier_id,
    giver.otdr AS source_otdr,
    taker.otdr AS target_otdr,
    0.2::DOUBLE * giver.deliveries AS moved_orders,
    current_otdr,
    current_otdr + moved_orders * (target_otdr - source_otdr) / all_deliveries AS projected_otdr
FROM lanes AS giver, lanes AS taker, overall
WHERE giver.dest_region = taker.dest_region AND giver.carrier_id <> taker.carrier_id
