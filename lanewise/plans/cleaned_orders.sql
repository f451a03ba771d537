-- Tables that every job's statement may use: the parsed records of all feeds, the cleaned
-- orders, those orders beside their dimensions, and the calendar.
WITH csv_fields AS (
    SELECT
        line_id,
        line_text,
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw,
        list_transform(
            raw,
            lambda f: nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
        ) AS fields
    FROM staging_csv_lines
    WHERE line_no <> 1 AND line_text <> ''
),
csv_verdicts AS (
    SELECT
        line_id,
        len(raw) = 12
            AND array_to_string(raw, ',') = line_text
            AND len(list_filter(
                fields[6:8], lambda f: NOT regexp_full_match(f, '-?[0-9]{1,16}(\.[0-9]{1,2})?')
            )) = 0 AS loaded,
        CASE WHEN loaded THEN fields END AS kept
    FROM csv_fields
),
csv_records AS (
    SELECT
        line_id,
        loaded,
        kept[1] AS order_id,
        kept[2] AS customer_id,
        kept[3] AS product_id,
        kept[4] AS carrier_id,
        kept[5] AS dest_region,
        kept[6]::DECIMAL(18, 2) AS sales_amount,
        kept[7]::DECIMAL(18, 2) AS shipping_cost,
        kept[8]::DECIMAL(18, 2) AS product_cost,
        kept[9] AS order_date,
        kept[10] AS promised_date,
        kept[11] AS delivered_date,
        kept[12] AS status
    FROM csv_verdicts
),
received AS (
    SELECT 'staging_shipments' AS feed, * FROM staging_shipments
    UNION ALL BY NAME
    SELECT 'staging_batch' AS feed, * RENAME (batch_seq AS ingest_seq) FROM staging_batch
    UNION ALL BY NAME
    SELECT 'csv' AS feed, * EXCLUDE (loaded) RENAME (line_id AS ingest_seq) FROM csv_records
),
parsed AS (
    SELECT
        * EXCLUDE (order_date, promised_date, delivered_date),
        CASE
            WHEN COLUMNS('(.*_date)') SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}'
                AND COLUMNS('(.*_date)') >= '0001'
            THEN try_cast(COLUMNS('(.*_date)') AS DATE)
        END AS '\1'
    FROM received
),
all_records AS (
    SELECT
        *,
        feed = 'staging_batch' AS from_batch,
        coalesce(order_date IS NOT NULL AND sales_amount > 0, false) AS is_valid,
        (delivered_date - order_date)::INTEGER AS actual_days,
        (promised_date - order_date)::INTEGER AS promised_days,
        (delivered_date - promised_date)::INTEGER AS delay_days,
        (sales_amount::DECIMAL(20, 2) - shipping_cost - product_cost)::DECIMAL(20, 2) AS margin,
        date_trunc('month', order_date)::DATE AS month_start,
        CASE
            WHEN delivered_date IS NULL THEN 'En Tránsito / Pendiente'
            WHEN delivered_date <= promised_date THEN 'A Tiempo'
            ELSE 'Atrasado'
        END AS sla_flag,
        status IS NOT DISTINCT FROM 'Cancelado' AS cancelled,
        status IS NOT DISTINCT FROM 'Entregado' AS delivered,
        delivered AND sla_flag = 'A Tiempo' AS on_time,
        delivered AND sla_flag = 'Atrasado' AS late
    FROM parsed
),
records AS (
    SELECT * FROM all_records WHERE feed <> 'csv'
),
fact AS (
    SELECT DISTINCT ON (order_id) * REPLACE (coalesce(status, 'Desconocido') AS status)
    FROM records
    WHERE is_valid AND NOT from_batch
    ORDER BY order_date, ingest_seq
),
wide_fact AS (
    SELECT *
    FROM fact
    LEFT JOIN customer_master USING (customer_id)
    LEFT JOIN product_master USING (product_id)
    LEFT JOIN carrier_master USING (carrier_id)
),
calendar AS (
    SELECT day::DATE AS date
    FROM generate_series(DATE '2024-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS days (day)
),
calendar_fact AS (
    SELECT * FROM wide_fact WHERE order_date IN (SELECT date FROM calendar)
)
