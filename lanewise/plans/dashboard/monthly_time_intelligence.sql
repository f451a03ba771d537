WITH months AS (
    SELECT
        date AS month_start,
        sum(sales_amount) AS sales,
        sum(margin) AS margin,
        coalesce(avg(on_time::INTEGER) FILTER (delivered), 0) AS otdr
    FROM calendar
    LEFT JOIN fact ON fact.month_start = date
    WHERE day(date) = 1
    GROUP BY date
)
SELECT
    this.month_start,
    this.sales,
    earlier.sales AS sales_sply,
    coalesce((coalesce(this.sales, 0) - earlier.sales) / earlier.sales, 0) AS sales_yoy,
    this.otdr,
    coalesce(earlier.otdr, 0) AS otdr_sply,
    this.otdr - otdr_sply AS otdr_yoy,
    sum(this.sales) OVER so_far AS sales_ytd,
    sum(this.margin) OVER so_far AS margin_ytd
FROM months AS this
LEFT JOIN months AS earlier ON earlier.month_start = this.month_start - INTERVAL 1 YEAR
WINDOW so_far AS (PARTITION BY year(this.month_start) ORDER BY this.month_start)
