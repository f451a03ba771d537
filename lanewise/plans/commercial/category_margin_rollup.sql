SELECT
    CASE grouping(category, subcategory)
        WHEN 0 THEN 'subcategory' WHEN 1 THEN 'category' ELSE 'total'
    END AS level,
    category,
    subcategory,
    count(*) AS total_orders,
    sum(sales_amount) AS total_sales,
    avg(shipping_cost) AS avg_shipping_cost,
    sum(margin) AS operating_margin,
    coalesce(sum(margin) / sum(sales_amount), 0) AS margin_rate
FROM wide_fact
GROUP BY ROLLUP (category, subcategory)
HAVING count(*) > 0
