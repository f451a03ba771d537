WITH verdicts AS (
    UNPIVOT (
        SELECT
            sales_amount,
            order_id IS NULL AS null_order_id,
            customer_master.customer_id IS NULL AS unknown_customer,
            product_master.product_id IS NULL AS unknown_product,
            carrier_master.carrier_id IS NULL AS unknown_carrier,
            year(order_date) NOT BETWEEN 2024 AND 2026 AS outside_calendar,
            promised_date IS NULL AS no_promised_date,
            actual_days < 0 AS delivered_before_order,
            delivered AND delivered_date IS NULL AS delivered_without_date,
            cancelled AND delivered_date IS NOT NULL AS cancelled_with_date,
            margin IS NULL AS missing_cost
        FROM fact
        LEFT JOIN customer_master USING (customer_id)
        LEFT JOIN product_master USING (product_id)
        LEFT JOIN carrier_master USING (carrier_id)
    ) ON COLUMNS(* EXCLUDE (sales_amount)) INTO NAME rule VALUE is_broken
),
rules AS (
    SELECT unnest([
        'null_order_id', 'unknown_customer', 'unknown_product', 'unknown_carrier',
        'outside_calendar', 'no_promised_date', 'delivered_before_order',
        'delivered_without_date', 'cancelled_with_date', 'missing_cost'
    ]) AS rule
)
SELECT
    rule,
    (SELECT count(*) FROM fact) AS checked_orders,
    count(*) FILTER (is_broken) AS failed_orders,
    coalesce(sum(sales_amount) FILTER (is_broken), 0) AS failed_sales
FROM rules
LEFT JOIN verdicts USING (rule)
GROUP BY rule
