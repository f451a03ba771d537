WITH spellings AS (
    SELECT column_name, variant, count(*) AS total_orders, sum(sales_amount) AS total_sales
    FROM fact UNPIVOT (variant FOR column_name IN (status, carrier_id, dest_region))
    GROUP BY column_name, variant
)
SELECT
    column_name,
    variant,
    first_value(variant) OVER (
        PARTITION BY column_name, strip_accents(lower(trim(variant, ' ')))
        ORDER BY total_orders DESC, variant
    ) AS usual_spelling,
    total_orders,
    total_sales
FROM spellings
QUALIFY variant <> usual_spelling
