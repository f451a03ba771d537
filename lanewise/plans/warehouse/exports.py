"""CSV exports of the star schema for dashboard tools."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators import cleaning
from lanewise.operators.fact import build_basic_fact, build_enriched_fact
from lanewise.operators.star import Star, join_star
from lanewise.sources import schemas
from lanewise.sources.concurrency import run_concurrently
from lanewise.sources.csv_files import read_csv, write_csv
from lanewise.sources.inputs import validate_input_schemas, read_input
from lanewise.sources.scratch import materialize, resolve_output_folder, scratch_scope
from lanewise.sources.star_csv import (
    get_header_mapping,
    read_staging,
    read_star_csv,
    write_star_csv,
)
from lanewise.sources.warehouse import STAR_INPUTS, TABLE_FOLDERS, derive_star

_WIDE_COLUMNS = (
    *(
        "ingest_seq",
        "order_id",
        "dest_region",
        "status",
        "order_date",
        "delivered_date",
    ),
    *("shipping_cost", "sales_amount"),
    *("segment", "region", "tenure_years"),
    *("category", "subcategory"),
    *("carrier_name", "sla_days"),
    *("year", "quarter", "iso_week"),
)


def build_orders_with_lineage(staging: DataFrame) -> DataFrame:
    """Return the cleaned orders with their raw status and their source record's ``ingest_seq``.

    Empty strings are read back from CSV as null, so the order id alone is not a unique key.
    """
    orders = cleaning.derive_columns(
        cleaning.dedup_earliest(cleaning.get_valid_records(staging))
    )
    return orders.select(*schemas.TRACED_FACT.names)


def denormalize_orders(star: Star) -> DataFrame:
    """Join each order to all four dimensions, leaving attributes null for unmatched keys."""
    denormalized = join_star(star, _WIDE_COLUMNS).select(*_WIDE_COLUMNS)
    return denormalized.withColumnRenamed("region", "customer_region")


@scratch_scope()
def files_to_fact(spark: SparkSession, staging_dir: str, output_dir: str) -> DataFrame:
    """Clean a folder of staging CSV files into the fact, and export that as CSV for the dashboard.

    Headers are Spanish on both sides. The files have no order of arrival, so the records' own
    values decide between copies of the same date. Returns the fact as a scan of the export, which
    is its only copy and is replaced by the next run.
    """
    fact = build_enriched_fact(
        read_staging(spark, staging_dir, spanish=True), arrival=None
    )
    path = f"{output_dir}/{TABLE_FOLDERS['fact']}"
    headers = get_header_mapping("fact", spanish=True)
    write_csv(fact, path, headers)
    return read_csv(spark, path, schemas.ENRICHED_FACT, headers, exported_only=True)


def run_staging_files_to_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export staging as CSV, then build and export the fact table using only those files."""
    validate_input_schemas(spark, data_dir, "staging_shipments")
    export_dir = f"{resolve_output_folder(spark, output_dir)}/file_exchange"
    records = read_input(spark, data_dir, "staging_shipments").select(
        *schemas.RECORD.names
    )
    write_csv(
        records,
        f"{export_dir}/staging_shipments",
        get_header_mapping("staging", spanish=True),
    )
    return files_to_fact(spark, f"{export_dir}/staging_shipments", export_dir)


def run_star_schema_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spanish: bool = False,
) -> DataFrame:
    """Build the basic (first-seen) fact and four dimensions, and export them and staging as CSV.

    Staging is written to ``raw`` and the star schema to ``processed``. Returns the fact table.
    """
    validate_input_schemas(spark, data_dir, *STAR_INPUTS)
    export_dir = resolve_output_folder(spark, output_dir)
    staging = read_input(spark, data_dir, "staging_shipments")
    star = derive_star(spark, data_dir).with_fact(
        materialize(build_basic_fact(staging))
    )
    raw_path = f"{export_dir}/raw/staging_shipments"
    run_concurrently(
        spark,
        [
            partial(write_star_csv, star, f"{export_dir}/processed", spanish),
            partial(
                write_csv, staging, raw_path, get_header_mapping("staging", spanish)
            ),
        ],
    )
    return star.fact


def run_star_csv_reload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spanish: bool = False,
) -> DataFrame:
    """Export the star schema as CSV, read it back and denormalize it to one row per order."""
    export_dir = f"{resolve_output_folder(spark, output_dir)}/dashboard_model"
    fact = build_orders_with_lineage(read_input(spark, data_dir, "staging_shipments"))
    write_star_csv(derive_star(spark, data_dir).with_fact(fact), export_dir, spanish)
    return denormalize_orders(
        read_star_csv(spark, export_dir, spanish, schemas.TRACED_FACT)
    )
