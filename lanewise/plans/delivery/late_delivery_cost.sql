WITH tickets AS (
    SELECT order_id, count(*) AS tickets, sum(support_cost) AS support
    FROM (SELECT DISTINCT * FROM support_tickets)
    GROUP BY order_id
),
charges AS (
    SELECT order_id, count(*) AS charges, sum(redispatch_cost) AS redispatch
    FROM redispatches
    GROUP BY order_id
),
costed AS (
    SELECT *, coalesce(support, 0) + coalesce(redispatch, 0) AS cost
    FROM fact LEFT JOIN tickets USING (order_id) LEFT JOIN charges USING (order_id)
)
SELECT
    dest_region,
    carrier_id,
    count(*) FILTER (late) AS late_orders,
    coalesce(sum(tickets) FILTER (late), 0)::BIGINT AS ticket_count,
    coalesce(sum(charges) FILTER (late), 0)::BIGINT AS redispatch_count,
    coalesce(sum(support) FILTER (late), 0) AS support_cost,
    coalesce(sum(redispatch) FILTER (late), 0) AS redispatch_cost,
    sum(cost) FILTER (late) AS total_cost,
    avg(cost) FILTER (late) AS cost_per_late_order,
    avg(cost) FILTER (on_time) AS cost_per_on_time_order
FROM costed
GROUP BY ALL
HAVING late_orders > 0
