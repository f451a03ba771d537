SELECT
    dest_region,
    count(*) FILTER (delivered) AS delivered_orders,
    count(*) FILTER (late) AS late_orders,
    coalesce(late_orders / nullif(sum(late_orders) OVER (), 0), 0) AS delay_share,
    coalesce(delivered_orders / nullif(sum(delivered_orders) OVER (), 0), 0) AS delivery_share
FROM fact
GROUP BY dest_region
