SELECT
    order_id, carrier_id, order_date, promised_date, sales_amount,
    coalesce(status, 'Desconocido') AS status,
    count(*) OVER (PARTITION BY order_id) AS records
FROM records
WHERE is_valid AND order_id IS NOT NULL
QUALIFY delivered_date IS NULL
    AND NOT cancelled
    AND row_number() OVER (
        PARTITION BY order_id ORDER BY received_at DESC, from_batch DESC, ingest_seq DESC
    ) = 1
