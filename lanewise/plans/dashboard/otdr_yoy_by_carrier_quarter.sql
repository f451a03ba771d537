WITH quarters AS (
    SELECT DISTINCT year(date)::INTEGER AS year, quarter(date)::INTEGER AS quarter FROM calendar
),
in_view AS (
    SELECT
        *,
        CASE WHEN delivered AND quarter(order_date) = quarter THEN year - year(order_date) END
            AS years_ago
    FROM calendar_fact, quarters
)
SELECT
    carrier_name,
    year,
    quarter,
    count(*) FILTER (years_ago = 0) AS delivered_orders,
    coalesce(avg(on_time::INTEGER) FILTER (years_ago = 0), 0) AS otdr,
    coalesce(avg(on_time::INTEGER) FILTER (years_ago = 1), 0) AS otdr_sply,
    otdr - otdr_sply AS otdr_yoy
FROM in_view
GROUP BY carrier_name, year, quarter
