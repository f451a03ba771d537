SELECT
    order_id, carrier_id, customer_id, segment, promised_date, sales_amount,
    (DATE '2026-06-30' - promised_date)::INTEGER AS days_overdue,
    row_number() OVER (
        PARTITION BY carrier_id ORDER BY days_overdue DESC, sales_amount DESC, ingest_seq
    ) AS queue_position
FROM wide_fact
WHERE NOT cancelled
    AND order_date <= DATE '2026-06-30'
    AND promised_date < DATE '2026-06-30'
    AND coalesce(delivered_date > DATE '2026-06-30', true)
