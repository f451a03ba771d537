WITH deliveries AS (
    SELECT
        carrier_id,
        date_trunc('month', delivered_date)::DATE AS month_start,
        shipping_cost,
        delay_days > 2 AS overdue,
        (
            SELECT arg_max(least(daily_rate::DECIMAL(28, 2) * delay_days, order_cap), terms_id)
            FROM (SELECT terms.*, fact.delay_days FROM carrier_penalty_terms AS terms) AS terms
            WHERE terms.carrier_id = fact.carrier_id
                AND order_date BETWEEN valid_from AND coalesce(valid_to, order_date)
        ) AS amount
    FROM fact
    WHERE delivered_date IS NOT NULL
),
months AS (
    SELECT
        carrier_id,
        month_start,
        count(*) FILTER (overdue) AS penalty_orders,
        count(*) FILTER (overdue AND amount IS NULL) AS unpriced_orders,
        coalesce(sum(amount) FILTER (overdue), 0) AS gross_penalty,
        sum(shipping_cost)::DECIMAL(28, 2) AS freight
    FROM deliveries
    GROUP BY ALL
    HAVING penalty_orders > 0
),
capped AS (
    SELECT
        * EXCLUDE (freight),
        round(freight * (
            SELECT arg_max_null(monthly_cap_share, terms_id)
            FROM carrier_penalty_terms AS terms
            WHERE terms.carrier_id = months.carrier_id
                AND month_start BETWEEN valid_from AND coalesce(valid_to, month_start)
        ), 2)::DECIMAL(38, 2) AS monthly_cap
    FROM months
)
SELECT *, least(gross_penalty, monthly_cap) AS penalty_due FROM capped
