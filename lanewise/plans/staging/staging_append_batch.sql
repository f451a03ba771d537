SELECT ingest_seq, false AS from_batch, * EXCLUDE (ingest_seq)
FROM staging_shipments
UNION ALL
SELECT
    (SELECT coalesce(max(ingest_seq), 0) FROM staging_shipments)
        + row_number() OVER (ORDER BY batch_seq),
    true,
    * EXCLUDE (batch_seq)
FROM staging_batch
