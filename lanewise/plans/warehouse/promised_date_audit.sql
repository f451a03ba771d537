SELECT
    order_id,
    carrier_id,
    order_date,
    promised_date,
    order_date + sla_days AS sla_date,
    (promised_date - sla_date)::INTEGER AS promise_shift_days,
    delivered_date <= sla_date AS met_sla
FROM wide_fact
