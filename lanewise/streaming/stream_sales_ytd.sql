SELECT
    segment,
    month_start,
    sum(sales_amount) AS sales,
    sum(sum(sales_amount)) OVER so_far AS sales_ytd,
    sum(sum(margin)) OVER so_far AS margin_ytd
FROM calendar_fact
GROUP BY segment, month_start
WINDOW so_far AS (PARTITION BY segment, year(month_start) ORDER BY month_start)
