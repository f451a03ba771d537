SELECT
    grouping(dest_region, carrier_name, category, year)::INTEGER AS omitted_mask,
    dest_region,
    carrier_name,
    category,
    year,
    count(*) AS total_orders,
    sum(sales_amount) AS total_sales,
    sum(margin) AS operating_margin,
    coalesce(avg(on_time::INTEGER) FILTER (delivered), 0) AS otdr,
    coalesce(sum(margin) / sum(sales_amount), 0) AS margin_rate
FROM (SELECT *, year(order_date)::INTEGER AS year FROM wide_fact)
GROUP BY CUBE (dest_region, carrier_name, category, year)
HAVING count(*) > 0
