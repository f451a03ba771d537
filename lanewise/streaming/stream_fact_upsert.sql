SELECT
    order_id, ingest_seq, customer_id, product_id, carrier_id, dest_region, order_date, status,
    sales_amount, actual_days, promised_days, margin, sla_flag
FROM fact
