WITH months AS (
    SELECT
        row_number() OVER (ORDER BY month_start DESC) AS position,
        month_start,
        sum(sales_amount) AS sales,
        sum(margin) AS margin
    FROM fact
    GROUP BY month_start
)
SELECT
    this.position,
    year(this.month_start)::INTEGER AS year,
    month(this.month_start)::INTEGER AS month,
    this.sales,
    earlier.sales AS prior_year_sales,
    round((1000000 * (this.sales - earlier.sales))::HUGEINT / (100 * earlier.sales)::HUGEINT) / 100
        AS yoy_pct,
    this.margin
FROM months AS this
LEFT JOIN months AS earlier ON earlier.position = this.position + 12
