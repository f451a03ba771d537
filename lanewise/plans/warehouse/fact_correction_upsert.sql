WITH candidates AS (
    SELECT * FROM fact
    UNION ALL
    SELECT * FROM records WHERE from_batch AND is_valid
)
SELECT
    order_id,
    CASE
        WHEN NOT from_batch THEN 'kept'
        WHEN bool_and(from_batch) OVER (PARTITION BY order_id) THEN 'inserted'
        ELSE 'updated'
    END AS action,
    customer_id, carrier_id, order_date, promised_date, delivered_date,
    coalesce(status, 'Desconocido') AS status,
    sales_amount, margin, sla_flag
FROM candidates
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY from_batch DESC, ingest_seq DESC) = 1
