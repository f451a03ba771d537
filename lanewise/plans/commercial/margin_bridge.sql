WITH compared AS (
    SELECT *, year(order_date) = 2024 AS before, year(order_date) = 2025 AS after
    FROM wide_fact
    WHERE margin IS NOT NULL AND (before OR after)
)
SELECT
    category,
    subcategory,
    count(*) FILTER (before) AS orders_before,
    count(*) FILTER (after) AS orders_after,
    coalesce(sum(margin) FILTER (before), 0) AS margin_before,
    coalesce(sum(margin) FILTER (after), 0) AS margin_after,
    (orders_after - orders_before)
        * coalesce(avg(margin) FILTER (before), avg(margin) FILTER (after)) AS volume_effect,
    orders_after * coalesce(avg(sales_amount) FILTER (after) - avg(sales_amount) FILTER (before), 0)
        AS ticket_effect,
    orders_after * coalesce(avg(product_cost) FILTER (before) - avg(product_cost) FILTER (after), 0)
        AS product_cost_effect,
    orders_after
        * coalesce(avg(shipping_cost) FILTER (before) - avg(shipping_cost) FILTER (after), 0)
        AS freight_effect
FROM compared
GROUP BY category, subcategory
