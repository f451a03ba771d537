SELECT
    ticket_id,
    order_id,
    support_cost,
    order_date IS NOT NULL AS matched,
    carrier_id,
    dest_region,
    sla_flag,
    (opened_at::DATE - promised_date)::INTEGER AS days_past_promise
FROM (SELECT DISTINCT * FROM support_tickets) LEFT JOIN fact USING (order_id)
