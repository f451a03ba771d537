WITH kept AS (
    SELECT *, quarter(order_date)::INTEGER AS quarter
    FROM wide_fact
    WHERE year(order_date) = 2025
        AND segment = 'Particular'
        AND tenure_years >= 2
        AND category IN ('Jardín', 'Música')
        AND sla_days <= 4
)
SELECT
    quarter,
    count(*) AS total_orders,
    sum(sales_amount) AS total_sales,
    coalesce(avg(on_time::INTEGER) FILTER (delivered), 0) AS otdr,
    coalesce(sum(margin) / sum(sales_amount), 0) AS margin_rate
FROM kept
GROUP BY ROLLUP (quarter)
