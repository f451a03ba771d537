WITH corrected AS (
    SELECT DISTINCT ON (order_id) *
    FROM (SELECT * FROM fact UNION ALL SELECT * FROM records WHERE from_batch AND is_valid)
    ORDER BY from_batch DESC, ingest_seq DESC
),
updated_customers AS (
    SELECT DISTINCT ON (customer_id) customer_id, segment
    FROM (SELECT * FROM customer_master UNION ALL BY NAME SELECT * FROM customer_updates)
    ORDER BY effective_date DESC NULLS LAST, update_seq DESC
),
stages AS (
    SELECT 'before' AS stage, fact.*, segment
    FROM fact LEFT JOIN customer_master USING (customer_id)
    UNION ALL
    SELECT 'after', corrected.*, segment
    FROM corrected LEFT JOIN updated_customers USING (customer_id)
)
SELECT
    stage,
    segment,
    carrier_name,
    count(*) AS total_orders,
    sum(sales_amount) AS total_sales,
    sum(margin) AS operating_margin,
    coalesce(count(*) FILTER (on_time) / nullif(count(*) FILTER (delivered), 0), 0) AS otdr
FROM stages LEFT JOIN carrier_master USING (carrier_id)
GROUP BY ALL
