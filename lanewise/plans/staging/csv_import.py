"""Import external CSV files into an input folder that the jobs can read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.operators.ordered import with_row_number
from lanewise.sources import schemas
from lanewise.sources.csv_files import read_csv
from lanewise.sources.inputs import input_path, read_input
from lanewise.sources.scratch import materialize, scratch_scope
from lanewise.sources.star_csv import get_header_mapping, read_staging


def add_ingest_metadata(records: DataFrame) -> DataFrame:
    """Add the staging columns ``ingest_seq`` and ``received_at`` to records read from CSV files.

    ``ingest_seq`` follows file path and line order; ``received_at`` is the file modification time.
    """
    # Each CSV file is read sequentially by a single task, so these ids increase in line order.
    with_metadata = records.select(
        "*",
        F.col("_metadata.file_modification_time")
        .cast(schemas.TIMESTAMP)
        .alias("received_at"),
        F.col("_metadata.file_path").alias("file"),
        F.monotonically_increasing_id().alias("line"),
    )
    numbered = with_row_number(
        materialize(with_metadata), [], ["file", "line"], "ingest_seq"
    )
    return numbered.select(*schemas.STAGING.names)


@scratch_scope()
def import_csv(
    spark: SparkSession,
    data_dir: str,
    shipments: str,
    customers: str,
    products: str,
    carriers: str,
    spanish: bool = False,
) -> DataFrame:
    """Populate a new input folder from CSV files of shipments and master data.

    Each source is a file or a folder of files. Returns the staging table.
    """
    tables = {
        "staging_shipments": add_ingest_metadata(
            read_staging(spark, shipments, spanish)
        )
    }
    for table, dimension, path in (
        ("customer_master", "customers", customers),
        ("product_master", "products", products),
        ("carrier_master", "carriers", carriers),
    ):
        tables[table] = read_csv(
            spark, path, schemas.INPUTS[table], get_header_mapping(dimension, spanish)
        )
    for table, df in tables.items():
        df.write.parquet(input_path(data_dir, table))
    return read_input(spark, data_dir, "staging_shipments")
