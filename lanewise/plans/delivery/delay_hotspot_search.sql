WITH deliveries AS (
    SELECT *, isodow(order_date)::INTEGER AS weekday FROM wide_fact WHERE delivered
),
overall AS (
    SELECT count(*) AS all_orders, count(*) FILTER (late) AS all_late FROM deliveries
),
slices AS (
    SELECT
        carrier_id, dest_region, subcategory, segment, weekday,
        count(*) AS delivered_orders,
        count(*) FILTER (late) AS late_orders,
        5 - bit_count(grouping(carrier_id, dest_region, subcategory, segment, weekday)) AS fixed
    FROM deliveries
    GROUP BY CUBE (carrier_id, dest_region, subcategory, segment, weekday)
)
SELECT
    row_number() OVER (
        ORDER BY
            late_orders * all_orders - delivered_orders * all_late DESC,
            carrier_id NULLS FIRST,
            dest_region NULLS FIRST,
            subcategory NULLS FIRST,
            segment NULLS FIRST,
            weekday NULLS FIRST
    ) AS position,
    slices.* EXCLUDE (fixed),
    late_orders - delivered_orders * all_late / all_orders AS excess_late
FROM slices, overall
WHERE fixed BETWEEN 1 AND 3
    AND fixed = list_count([carrier_id, dest_region, subcategory, segment, weekday::VARCHAR])
QUALIFY position <= 50
