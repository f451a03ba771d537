SELECT row_number() OVER (ORDER BY ingest_seq) AS position, * EXCLUDE (received_at)
FROM staging_shipments
QUALIFY position <= 5
