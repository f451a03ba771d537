SELECT
    ingest_seq,
    nullif(order_id, '') AS order_id,
    nullif(dest_region, '') AS dest_region,
    nullif(status, '') AS status,
    order_date,
    delivered_date,
    shipping_cost,
    sales_amount,
    nullif(segment, '') AS segment,
    nullif(region, '') AS customer_region,
    tenure_years,
    nullif(category, '') AS category,
    nullif(subcategory, '') AS subcategory,
    nullif(carrier_name, '') AS carrier_name,
    sla_days,
    year(date)::INTEGER AS year,
    quarter(date)::INTEGER AS quarter,
    week(date)::INTEGER AS iso_week
FROM (FROM records SEMI JOIN fact USING (feed, ingest_seq)) AS fact
LEFT JOIN customer_master ON customer_master.customer_id = nullif(fact.customer_id, '')
LEFT JOIN product_master ON product_master.product_id = nullif(fact.product_id, '')
LEFT JOIN carrier_master ON carrier_master.carrier_id = nullif(fact.carrier_id, '')
LEFT JOIN calendar ON date = order_date
