"""Data quality reports on raw records: dropped rows, column profiles and duplicate conflicts."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.arithmetic import coalesce_zero
from lanewise.functions.dates import parse_date
from lanewise.operators.cleaning import duplicate_rank, rejection_reason
from lanewise.sources import schemas
from lanewise.sources.inputs import read_input
from lanewise.sources.scratch import materialize, resolve_output_folder
from lanewise.sources.tables import store


def find_dropped_records(staging: DataFrame) -> DataFrame:
    """Return the raw records that cleaning drops, with the reason and the record kept instead.

    ``duplicate_rank`` is a duplicate's rank among the valid records of its order; rank 1 is kept.
    ``kept_ingest_seq`` is null for an order with no valid record.
    """
    reason = F.coalesce(rejection_reason(), F.lit("duplicate"))
    with_reason = staging.withColumns(
        {"reason": reason, "_received": F.col("order_date")}
    )
    return (
        duplicate_rank(with_reason.withColumn("order_date", parse_date("order_date")))
        .where(~F.col("duplicate_rank").eqNullSafe(1))
        .withColumn("order_date", F.col("_received"))
        .select(*staging.columns, "reason", "duplicate_rank", "kept_arrival")
        .withColumnRenamed("kept_arrival", "kept_ingest_seq")
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact null, distinct, most-frequent-value and invalid counts per raw column."""
    spark = next(iter(tables.values())).sparkSession

    # One scan per column: this costs no extra I/O on columnar files and avoids exploding rows.
    def select_column_values(table: str, name: str) -> DataFrame:
        value_col = (
            "amount" if schemas.RECORD[name].dataType == schemas.MONEY else "text"
        )
        return tables[table].select(
            F.lit(table).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.col(name).alias(value_col),
        )

    columns = [(table, name) for table in tables for name in schemas.RECORD.names]
    frequencies = (
        reduce(
            _union_by_name,
            [select_column_values(table, name) for table, name in columns],
        )
        .groupBy("table_name", "column_name", "text", "amount")
        .agg(F.count("*").alias("rows"))
    )
    # Add an uncounted placeholder row per column, so that empty tables still appear in the profile.
    placeholders = (
        spark.range(1, numPartitions=1)
        .select(F.explode(F.lit(list(tables))).alias("table_name"))
        .withColumn("column_name", F.explode(F.lit(schemas.RECORD.names)))
    )

    has_value = F.col("text").isNotNull() | F.col("amount").isNotNull()
    is_date = F.col("column_name").isin(*schemas.DATE_COLUMNS)
    is_invalid = (is_date & has_value & parse_date("text").isNull()) | (
        (F.col("column_name") == "sales_amount") & (F.col("amount") <= 0)
    )
    row_count = F.col("rows")
    return (
        _union_by_name(frequencies, placeholders)
        .groupBy("table_name", "column_name")
        .agg(
            coalesce_zero(F.sum(row_count)).alias("total_rows"),
            coalesce_zero(F.sum(F.when(~has_value, row_count))).alias("null_rows"),
            F.count_if(has_value).alias("distinct_values"),
            coalesce_zero(F.max(F.when(has_value, row_count))).alias("top_value_rows"),
            coalesce_zero(F.sum(F.when(is_invalid, row_count))).alias("invalid_rows"),
        )
    )


def _union_by_name(upper: DataFrame, lower: DataFrame) -> DataFrame:
    return upper.unionByName(lower, allowMissingColumns=True)


def find_duplicate_conflicts(staging: DataFrame) -> DataFrame:
    """For each duplicated order, count its distinct versions and list the columns that differ."""
    compare_cols = [name for name in schemas.RECORD.names if name != "order_id"]
    hashed = staging.dropna(subset="order_id").withColumn(
        "id_hash", F.xxhash64("order_id")
    )
    # Duplicates are rare, so only those orders are compared in full. Join on a hash of the id
    # because Spark won't split a skewed join partition when the next step groups by the join key.
    duplicate_hashes = materialize(
        hashed.groupBy("id_hash").count().where(F.col("count") > 1).select("id_hash")
    )
    versions = (
        hashed.join(duplicate_hashes, "id_hash", "left_semi")
        .groupBy("order_id", *compare_cols)
        .agg(
            F.count("*").alias("records"),
            F.min("ingest_seq").alias("first_ingest_seq"),
            F.max("ingest_seq").alias("last_ingest_seq"),
        )
    )

    def name_if_differing(name: str) -> Column:
        is_partly_null = F.count(name).between(1, F.count("*") - 1)
        return F.when(is_partly_null | (F.min(name) != F.max(name)), name)

    orders = versions.groupBy("order_id").agg(
        F.sum("records").alias("records"),
        F.count("*").alias("versions"),
        F.concat_ws(",", *map(name_if_differing, compare_cols)).alias(
            "differing_columns"
        ),
        F.min("first_ingest_seq").alias("first_ingest_seq"),
        F.max("last_ingest_seq").alias("last_ingest_seq"),
    )
    return orders.where(F.col("records") > 1)


def run_staging_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and list the records that cleaning drops, to reconcile staging with the fact table."""
    dropped = find_dropped_records(read_input(spark, data_dir, "staging_shipments"))
    quarantined = store(
        dropped, f"{resolve_output_folder(spark, output_dir)}/staging_quarantine"
    )
    return quarantined.select(
        "ingest_seq", "order_id", "reason", "duplicate_rank", "kept_ingest_seq"
    )


def run_staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of staging and the next batch, to detect a broken feed before loading."""
    table_names = ("staging_shipments", "staging_batch")
    return profile_columns(
        {name: read_input(spark, data_dir, name) for name in table_names}
    )


def run_duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish exact duplicates of an order from duplicates with conflicting values."""
    return find_duplicate_conflicts(read_input(spark, data_dir, "staging_shipments"))
