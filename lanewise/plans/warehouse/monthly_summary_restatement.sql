WITH merged AS (
    SELECT DISTINCT ON (order_id) * FROM records WHERE is_valid
    ORDER BY order_date, from_batch, ingest_seq
),
both_states AS (
    SELECT true AS is_before, * FROM fact
    UNION ALL
    SELECT false, * FROM merged
)
SELECT
    year(month_start)::INTEGER AS year,
    month(month_start)::INTEGER AS month,
    sum(sales_amount) FILTER (is_before) AS sales_before,
    sum(margin) FILTER (is_before) AS margin_before,
    count(order_id) FILTER (is_before) AS order_count_before,
    sum(sales_amount) FILTER (NOT is_before) AS sales,
    sum(margin) FILTER (NOT is_before) AS margin,
    count(order_id) FILTER (NOT is_before) AS order_count
FROM both_states
GROUP BY month_start
