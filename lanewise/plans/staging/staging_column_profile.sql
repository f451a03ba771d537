WITH cells AS (
    SELECT
        feed AS table_name,
        column_name,
        value,
        count(*) AS n,
        CASE
            WHEN value IS NULL THEN false
            WHEN column_name = 'sales_amount' THEN try_cast(value AS DECIMAL(18, 2)) <= 0
            WHEN column_name LIKE '%_date' THEN length(value) <> 10
                OR try_cast(value AS DATE)::VARCHAR IS DISTINCT FROM value
        END AS is_invalid
    FROM (
        SELECT feed, COLUMNS(* EXCLUDE (feed, ingest_seq, received_at))::VARCHAR
        FROM received
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (feed))))
    GROUP BY table_name, column_name, value
),
listed AS (
    SELECT table_name, column_name
    FROM (VALUES ('staging_shipments'), ('staging_batch')) AS tables (table_name),
        (DESCRIBE SELECT * EXCLUDE (ingest_seq, received_at) FROM staging_shipments)
)
SELECT
    table_name,
    column_name,
    coalesce(sum(n), 0)::BIGINT AS total_rows,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
    count(value) AS distinct_values,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_value_rows,
    coalesce(sum(n) FILTER (is_invalid), 0)::BIGINT AS invalid_rows
FROM listed
LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
