SELECT
    segment,
    category,
    sum(sales_amount) AS total_sales,
    sum(product_cost) AS total_product_cost,
    sum(shipping_cost) AS total_shipping_cost,
    sum(margin) AS operating_margin,
    coalesce(operating_margin / total_sales, 0) AS margin_rate,
    total_sales / count(*) AS average_ticket
FROM wide_fact
GROUP BY segment, category
