WITH ranked AS (
    SELECT
        dest_region,
        date_trunc('quarter', order_date)::DATE AS quarter_start,
        carrier_id,
        count(*) AS delivered_orders,
        count(*) FILTER (on_time) / count(*) AS otdr,
        (rank() OVER (PARTITION BY dest_region, quarter_start ORDER BY otdr DESC))::INTEGER
            AS otdr_rank,
        max(otdr) OVER (PARTITION BY dest_region, quarter_start) AS best_otdr
    FROM fact
    WHERE delivered AND dest_region IS NOT NULL AND carrier_id IS NOT NULL
    GROUP BY dest_region, quarter_start, carrier_id
)
SELECT this.*, earlier.otdr_rank AS previous_rank
FROM ranked AS this
LEFT JOIN ranked AS earlier
    ON earlier.dest_region = this.dest_region
    AND earlier.carrier_id = this.carrier_id
    AND earlier.quarter_start = this.quarter_start - INTERVAL 3 MONTH
