WITH members AS (
    SELECT
        customer_id,
        min(month_start) AS cohort_month,
        count(*) OVER (PARTITION BY min(month_start)) AS cohort_customers
    FROM fact
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, month_start)::INTEGER AS months_since,
    cohort_customers,
    count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_customers AS retention,
    sum(sales_amount) AS sales
FROM fact
JOIN members USING (customer_id)
GROUP BY cohort_month, months_since, cohort_customers
