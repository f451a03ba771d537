"""Preview the append-only staging table and append new batches to it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.operators.ordered import with_row_number
from lanewise.operators.relational import top_n_rows
from lanewise.sources import schemas
from lanewise.sources.inputs import validate_input_schemas, read_input
from lanewise.sources.scratch import resolve_output_folder
from lanewise.sources.tables import StoredTable

# load_id identifies the batch that appended a row, and is null for rows from the initial load.
STORED_STAGING_SCHEMA = schemas.build_schema(
    **schemas.column_types(schemas.STAGING), load_id=schemas.TEXT
)


def get_first_rows(staging: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` raw records in ingestion order, with a leading ``position`` column."""
    return top_n_rows(
        staging.select("ingest_seq", *schemas.RECORD.names), ["ingest_seq"], n
    )


def assign_ingest_seq(staging: DataFrame, batch: DataFrame) -> DataFrame:
    """Assign ``ingest_seq`` to the rows of ``batch``, continuing from the maximum in staging."""
    schemas.validate_schema("batch", batch.schema, schemas.BATCH)
    max_seq = F.coalesce(staging.agg(F.max("ingest_seq")).scalar(), F.lit(0))
    numbered = with_row_number(batch, [], ["batch_seq"], "position")
    return numbered.withColumn("ingest_seq", max_seq + F.col("position")).select(
        *schemas.STAGING.names
    )


def fingerprint(batch: DataFrame) -> str:
    """Return a content-based load id for ``batch`` that is independent of row order."""
    row_hash = F.xxhash64(F.to_json(F.struct(*batch.columns)), "received_at")
    row_count, checksum = batch.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(38,0)"))
    ).first()
    return f"{row_count}:{checksum}"


def append_batch(
    table: StoredTable, batch: DataFrame, load_id: str | None = None
) -> None:
    """Append ``batch`` to the stored staging table, unless its ``load_id`` is already present.

    Rows are not cleaned or deduplicated.
    """
    schemas.validate_schema("batch", batch.schema, schemas.BATCH)
    load_id = load_id or fingerprint(batch)
    existing = table.read()
    if existing.where(F.col("load_id") == load_id).isEmpty():
        table.apply(
            assign_ingest_seq(existing, batch).withColumn("load_id", F.lit(load_id))
        )


def run_staging_first_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Preview the first staging records in ingestion order."""
    return get_first_rows(read_input(spark, data_dir, "staging_shipments"), n)


def run_staging_append_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Idempotently append the next batch to the stored staging table."""
    validate_input_schemas(spark, data_dir, "staging_batch")
    table = StoredTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/staging",
        STORED_STAGING_SCHEMA,
    )
    if not table.version():
        validate_input_schemas(spark, data_dir, "staging_shipments")
        staging = read_input(spark, data_dir, "staging_shipments")
        table.replace(staging.withColumn("load_id", F.lit(None).cast("string")))
    append_batch(table, read_input(spark, data_dir, "staging_batch"))
    from_batch = F.col("load_id").isNotNull().alias("from_batch")
    return table.read().select(
        "ingest_seq", from_batch, *schemas.RECORD.names, "received_at"
    )
