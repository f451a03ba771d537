WITH cells AS (
    SELECT segment, carrier_name, period_start
    FROM (SELECT DISTINCT segment, carrier_name FROM wide_fact),
        (SELECT DISTINCT date_trunc('quarter', date)::DATE AS period_start FROM calendar)
),
in_view AS (
    SELECT
        cells.*,
        orders.* EXCLUDE (segment, carrier_name),
        year(order_date) = year(period_start) AS ytd,
        year(order_date) = year(period_start) - 1 AS ytd_before,
        ytd AND quarter(order_date) = quarter(period_start) AS now,
        ytd_before AND quarter(order_date) = quarter(period_start) AS before
    FROM cells
    LEFT JOIN calendar_fact AS orders
        ON orders.segment IS NOT DISTINCT FROM cells.segment
        AND orders.carrier_name IS NOT DISTINCT FROM cells.carrier_name
        AND quarter(order_date) <= quarter(period_start)
    UNION ALL BY NAME
    SELECT *, true AS now FROM wide_fact WHERE order_date NOT IN (SELECT date FROM calendar)
)
SELECT
    segment,
    carrier_name,
    period_start,
    count(*) FILTER (now) AS total_orders,
    count(*) FILTER (now AND delivered) AS delivered_orders,
    count(*) FILTER (now AND on_time) AS on_time_orders,
    count(*) FILTER (now AND late) AS late_orders,
    coalesce(on_time_orders / nullif(delivered_orders, 0), 0) AS otdr,
    coalesce(avg(cancelled::INTEGER) FILTER (now), 0) AS cancellation_rate,
    sum(sales_amount) FILTER (now) AS total_sales,
    sum(product_cost) FILTER (now) AS total_product_cost,
    sum(shipping_cost) FILTER (now) AS total_shipping_cost,
    sum(margin) FILTER (now) AS operating_margin,
    coalesce(operating_margin / total_sales, 0) AS margin_rate,
    coalesce(total_sales / nullif(total_orders, 0), 0) AS average_ticket,
    avg(actual_days) FILTER (now) AS avg_delivery_days,
    avg(promised_days) FILTER (now) AS avg_promised_days,
    avg(delay_days) FILTER (now AND delay_days > 0) AS avg_delay_days,
    coalesce(total_shipping_cost / total_sales, 0) AS freight_share,
    sum(sales_amount) FILTER (before) AS sales_sply,
    coalesce((coalesce(total_sales, 0) - sales_sply) / sales_sply, 0) AS sales_yoy,
    coalesce(avg(on_time::INTEGER) FILTER (before AND delivered), 0) AS otdr_sply,
    otdr - otdr_sply AS otdr_yoy,
    sum(sales_amount) FILTER (ytd) AS sales_ytd,
    sum(margin) FILTER (ytd) AS margin_ytd,
    coalesce(avg(on_time::INTEGER) FILTER (ytd AND delivered), 0) AS otdr_ytd,
    coalesce(coalesce(sales_ytd, 0) / sum(sales_amount) FILTER (ytd_before) - 1, 0) AS sales_ytd_yoy
FROM in_view
GROUP BY segment, carrier_name, period_start
