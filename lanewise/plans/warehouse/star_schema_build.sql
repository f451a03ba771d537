SELECT
    order_id, customer_id, product_id, carrier_id, dest_region,
    sales_amount, shipping_cost, product_cost, order_date, promised_date, delivered_date,
    status, actual_days, promised_days, sla_flag, margin
FROM records
WHERE NOT from_batch
    AND is_valid
    AND ingest_seq IN (SELECT min(ingest_seq) FROM staging_shipments GROUP BY order_id)
