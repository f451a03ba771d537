SELECT
    received_at::DATE AS received_date,
    count(*) FILTER (is_valid) AS accepted_records,
    count(*) FILTER (NOT is_valid) AS rejected_records,
    coalesce(sum(sales_amount) FILTER (is_valid), 0) AS accepted_sales
FROM records
WHERE NOT from_batch
GROUP BY received_date
