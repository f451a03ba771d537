WITH basic AS (
    SELECT * FROM records
    WHERE NOT from_batch
        AND is_valid
        AND ingest_seq IN (SELECT min(ingest_seq) FROM staging_shipments GROUP BY order_id)
)
SELECT
    fact.order_id,
    CASE WHEN basic.ingest_seq IS NULL THEN 'only_enriched' ELSE 'other_row' END AS difference,
    fact.ingest_seq AS enriched_seq,
    basic.ingest_seq AS basic_seq,
    fact.sales_amount AS enriched_sales,
    basic.sales_amount AS basic_sales,
    (enriched_sales - coalesce(basic_sales, 0))::DECIMAL(20, 2) AS sales_gap
FROM fact
LEFT JOIN basic ON basic.order_id IS NOT DISTINCT FROM fact.order_id
WHERE fact.ingest_seq IS DISTINCT FROM basic.ingest_seq
