WITH states AS (
    SELECT customer_id, segment, region, NULL::DATE AS valid_from FROM customer_master
    UNION ALL
    (
        SELECT DISTINCT ON (customer_id, effective_date)
            customer_id, segment, region, effective_date
        FROM customer_updates
        ORDER BY update_seq DESC
    )
),
changed AS (
    SELECT * FROM states
    WINDOW in_time AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER in_time = 1
        OR segment IS DISTINCT FROM lag(segment) OVER in_time
        OR region IS DISTINCT FROM lag(region) OVER in_time
)
SELECT
    customer_id,
    (row_number() OVER by_start)::INTEGER AS version,
    segment,
    region,
    valid_from,
    lead(valid_from) OVER by_start AS valid_to
FROM changed
WINDOW by_start AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
