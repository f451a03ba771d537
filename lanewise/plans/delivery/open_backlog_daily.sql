WITH order_days AS (
    SELECT
        carrier_id,
        date,
        sales_amount,
        order_date <= date AND coalesce(delivered_date > date, true) AS is_open,
        promised_date < date AS is_due
    FROM fact, calendar
    WHERE NOT cancelled AND date <= DATE '2026-06-30'
)
SELECT
    carrier_id,
    date,
    count(*) FILTER (is_open) AS open_orders,
    count(*) FILTER (is_open AND is_due) AS overdue_orders,
    coalesce(sum(sales_amount) FILTER (is_open), 0) AS open_sales
FROM order_days
GROUP BY carrier_id, date
