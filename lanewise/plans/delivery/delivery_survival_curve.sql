WITH observed AS (
    SELECT
        carrier_id,
        coalesce(delivered_date <= DATE '2026-06-30', false) AS is_completed,
        CASE WHEN is_completed THEN actual_days ELSE DATE '2026-06-30' - order_date END::INTEGER
            AS days
    FROM fact
    WHERE NOT cancelled AND order_date <= DATE '2026-06-30' AND coalesce(actual_days, 0) >= 0
),
steps AS (
    SELECT
        events.carrier_id,
        events.days,
        count(*) AS at_risk,
        count(*) FILTER (is_completed AND observed.days = events.days) AS completed
    FROM (SELECT DISTINCT carrier_id, days FROM observed WHERE is_completed) AS events
    JOIN observed
        ON observed.carrier_id IS NOT DISTINCT FROM events.carrier_id
        AND observed.days >= events.days
    GROUP BY events.carrier_id, events.days
)
SELECT
    *,
    product(1 - completed / at_risk) OVER (PARTITION BY carrier_id ORDER BY days)
        AS undelivered_share
FROM steps
