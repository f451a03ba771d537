-- A value is wrapped in a list so that null counts as a distinct value.
SELECT
    order_id,
    count(*) AS records,
    count(DISTINCT (
        customer_id, product_id, carrier_id, dest_region, sales_amount, shipping_cost,
        product_cost, order_date, promised_date, delivered_date, status
    )) AS versions,
    concat_ws(
        ',',
        CASE WHEN count(DISTINCT [customer_id]) > 1 THEN 'customer_id' END,
        CASE WHEN count(DISTINCT [product_id]) > 1 THEN 'product_id' END,
        CASE WHEN count(DISTINCT [carrier_id]) > 1 THEN 'carrier_id' END,
        CASE WHEN count(DISTINCT [dest_region]) > 1 THEN 'dest_region' END,
        CASE WHEN count(DISTINCT [sales_amount]) > 1 THEN 'sales_amount' END,
        CASE WHEN count(DISTINCT [shipping_cost]) > 1 THEN 'shipping_cost' END,
        CASE WHEN count(DISTINCT [product_cost]) > 1 THEN 'product_cost' END,
        CASE WHEN count(DISTINCT [order_date]) > 1 THEN 'order_date' END,
        CASE WHEN count(DISTINCT [promised_date]) > 1 THEN 'promised_date' END,
        CASE WHEN count(DISTINCT [delivered_date]) > 1 THEN 'delivered_date' END,
        CASE WHEN count(DISTINCT [status]) > 1 THEN 'status' END
    ) AS differing_columns,
    min(ingest_seq) AS first_ingest_seq,
    max(ingest_seq) AS last_ingest_seq
FROM staging_shipments
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING count(*) > 1
