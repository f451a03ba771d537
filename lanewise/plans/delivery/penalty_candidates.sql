SELECT
    carrier_id,
    carrier_name,
    count(*) AS penalty_orders,
    sum(sales_amount) AS penalty_sales,
    sum(shipping_cost) AS penalty_shipping_cost,
    max(delay_days) AS max_delay_days
FROM wide_fact
WHERE delay_days > 2
GROUP BY carrier_id, carrier_name
