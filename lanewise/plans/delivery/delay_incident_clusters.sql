WITH RECURSIVE cells AS (
    SELECT
        order_date,
        carrier_id,
        dest_region,
        count(*) FILTER (late) AS late_orders,
        row_number() OVER (ORDER BY order_date, carrier_id, dest_region) AS cell
    FROM fact
    WHERE delivered AND carrier_id IS NOT NULL AND dest_region IS NOT NULL
    GROUP BY order_date, carrier_id, dest_region
    HAVING late_orders >= 2 AND 2 * late_orders > count(*)
),
links AS (
    SELECT this.cell, other.cell AS neighbour
    FROM cells AS this
    JOIN cells AS other
        ON other.order_date BETWEEN this.order_date - 1 AND this.order_date + 1
        AND (other.carrier_id = this.carrier_id OR other.dest_region = this.dest_region)
),
reached (origin, cell) AS (
    SELECT cell, cell FROM cells
    UNION
    SELECT origin, neighbour FROM reached JOIN links USING (cell)
)
SELECT
    cells.* EXCLUDE (cell),
    dense_rank() OVER (ORDER BY first_cell) AS incident_no,
    incident_cells
FROM cells
JOIN (
    SELECT cell, min(origin) AS first_cell, count(*) AS incident_cells FROM reached GROUP BY cell
) USING (cell)
