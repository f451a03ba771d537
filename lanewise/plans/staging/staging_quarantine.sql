WITH ranked AS (
    SELECT
        ingest_seq,
        row_number() OVER (PARTITION BY order_id ORDER BY order_date, ingest_seq) AS duplicate_rank
    FROM records
    WHERE is_valid AND NOT from_batch
)
SELECT
    raw.ingest_seq,
    raw.order_id,
    CASE
        WHEN raw.order_date IS NULL THEN 'missing_order_date'
        WHEN records.order_date IS NULL THEN 'bad_order_date'
        WHEN raw.sales_amount IS NULL THEN 'missing_sales'
        WHEN raw.sales_amount <= 0 THEN 'non_positive_sales'
        ELSE 'duplicate'
    END AS reason,
    duplicate_rank,
    fact.ingest_seq AS kept_ingest_seq
FROM staging_shipments AS raw
JOIN records ON records.ingest_seq = raw.ingest_seq AND NOT records.from_batch
LEFT JOIN ranked ON ranked.ingest_seq = raw.ingest_seq
LEFT JOIN fact ON fact.order_id IS NOT DISTINCT FROM raw.order_id
WHERE duplicate_rank IS DISTINCT FROM 1
