WITH latest AS (
    SELECT DISTINCT ON (customer_id) * FROM customer_updates
    ORDER BY effective_date DESC, update_seq DESC
)
SELECT
    customer_id, segment, region, tenure_years, effective_date,
    CASE
        WHEN customer_id IN (SELECT customer_id FROM customer_master) THEN 'updated'
        ELSE 'inserted'
    END AS action
FROM latest
UNION ALL
SELECT customer_id, segment, region, tenure_years, NULL, 'kept'
FROM customer_master
ANTI JOIN latest USING (customer_id)
