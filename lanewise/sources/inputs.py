"""Readers for the raw input tables, each a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.sources.schemas import INPUTS, validate_schema

# Deduplication sorts each input split, and the records take several times their Parquet size in
# memory. These tables therefore use splits smaller than Spark's default: about a million records.
_SMALL_SPLIT_TABLES = ("staging_shipments", "staging_batch")
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_SPLIT_SIZE = "32m"


def input_path(data_dir: str, table: str) -> str:
    """Return the path of ``table`` in an input folder."""
    return f"{data_dir}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema.

    Shipment tables are read in small splits, unless the session sets its own split size.
    """
    schema = INPUTS[table]
    path = input_path(data_dir, table)
    if table not in _SMALL_SPLIT_TABLES or spark.conf.get(_SPLIT_SETTING, None):
        return spark.read.schema(schema).parquet(path)
    # A scan keeps its own session's split size, while a union runs in its left side's session.
    records = _with_small_splits(spark).read.schema(schema).parquet(path)
    return (
        spark.range(0).select().limit(0).unionByName(records, allowMissingColumns=True)
    )


def _with_small_splits(spark: SparkSession) -> SparkSession:
    """Clone the session with a smaller split size, so that other scans are unaffected."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name) or not name.startswith("spark."):
            session.conf.set(name, value)
    session.conf.set(_SPLIT_SETTING, _SPLIT_SIZE)
    return session


def validate_input_schemas(spark: SparkSession, data_dir: str, *tables: str) -> None:
    """Validate the Parquet file schemas against the declared schemas.

    Reading with an explicit schema fills missing columns with nulls, so jobs that publish tables
    call this first to avoid publishing empty ones.
    """
    for table in tables:
        validate_schema(
            table, spark.read.parquet(input_path(data_dir, table)).schema, INPUTS[table]
        )
