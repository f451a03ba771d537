WITH days AS (
    SELECT
        carrier_id, order_date, count(*) AS delivered_orders, count(*) FILTER (late) AS late_orders
    FROM fact
    WHERE delivered
    GROUP BY carrier_id, order_date
),
compared AS (
    SELECT this.*, sum(earlier.late_orders) AS a, sum(earlier.delivered_orders) AS b
    FROM days AS this
    LEFT JOIN days AS earlier
        ON earlier.carrier_id IS NOT DISTINCT FROM this.carrier_id
        AND earlier.order_date BETWEEN this.order_date - 28 AND this.order_date - 1
    GROUP BY ALL
)
SELECT
    * EXCLUDE (a, b),
    a / b AS baseline_rate,
    delivered_orders * baseline_rate
        + 3 * sqrt(delivered_orders * baseline_rate * (1 - baseline_rate)) AS upper_limit,
    coalesce(
        abs(late_orders * b - delivered_orders * a) * (late_orders * b - delivered_orders * a)
            > 9 * delivered_orders * a * (b - a),
        false
    ) AS alarm
FROM compared
