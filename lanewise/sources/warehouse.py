"""Load the star schema for reports, from either the raw inputs or a warehouse built from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.domain import CALENDAR, DateRange
from lanewise.operators import dimensions
from lanewise.operators.cleaning import clean_orders
from lanewise.operators.star import ORDER_YEAR, Star
from lanewise.sources import schemas
from lanewise.sources.inputs import read_input
from lanewise.sources.tables import StoredTable

# Folder name of each star schema table, in both the warehouse and CSV exports.
TABLE_FOLDERS = {
    "fact": "fact_shipments",
    "customers": "dim_customer",
    "products": "dim_product",
    "carriers": "dim_carrier",
    "calendar": "dim_calendar",
}
DIMENSION_SCHEMAS = {
    "customers": schemas.CUSTOMER,
    "products": schemas.PRODUCT,
    "carriers": schemas.CARRIER,
    "calendar": schemas.CALENDAR,
}

# The source table and transformation used to build each table.
_TABLE_BUILDERS = {
    "fact": ("staging_shipments", clean_orders),
    "customers": ("customer_master", dimensions.customer_dim),
    "products": ("product_master", dimensions.product_dim),
    "carriers": ("carrier_master", dimensions.carrier_dim),
}
STAR_INPUTS = tuple(source for source, _ in _TABLE_BUILDERS.values())


def fact_table(spark: SparkSession, warehouse_dir: str) -> StoredTable:
    """Return the stored 18-column fact table, partitioned by order year."""
    columns = schemas.column_types(schemas.ENRICHED_FACT) | {ORDER_YEAR: schemas.INT}
    path = f"{warehouse_dir}/{TABLE_FOLDERS['fact']}"
    schema = schemas.build_schema(**columns)
    bloom_columns = ["order_id", "customer_id"]
    return StoredTable(
        spark, path, schema, ["order_id"], [ORDER_YEAR], searched_by=bloom_columns
    )


def with_order_year(fact: DataFrame) -> DataFrame:
    """Add the fact table's partition column."""
    return fact.withColumn(ORDER_YEAR, F.year("order_date"))


def dimension_table(spark: SparkSession, warehouse_dir: str, name: str) -> StoredTable:
    """Return a stored dimension table by its name in the star schema."""
    schema = DIMENSION_SCHEMAS[name]
    return StoredTable(
        spark, f"{warehouse_dir}/{TABLE_FOLDERS[name]}", schema, schema.names[:1]
    )


def derive_star(
    spark: SparkSession, data_dir: str, date_range: DateRange = CALENDAR
) -> Star:
    """Build the star schema from the raw inputs. Each query reruns the staging data cleaning."""

    def build_table(name: str) -> DataFrame:
        if name == "calendar":
            return dimensions.build_calendar_dim(spark, date_range)
        source, transform = _TABLE_BUILDERS[name]
        return transform(read_input(spark, data_dir, source))

    return Star(build_table, date_range)


def open_warehouse(spark: SparkSession, warehouse_dir: str) -> Star:
    """Open the stored star schema, using the date range of its calendar dimension."""

    def read_table(name: str) -> DataFrame:
        if name == "fact":
            return fact_table(spark, warehouse_dir).read()
        return dimension_table(spark, warehouse_dir, name).read()

    return Star(read_table, get_calendar_range(read_table("calendar")))


def get_calendar_range(calendar: DataFrame) -> DateRange:
    """Return the first and last date of a calendar dimension."""
    return DateRange(*calendar.agg(F.min("date"), F.max("date")).first())


def is_warehouse(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has committed versions of the fact and all four dimensions."""
    return fact_table(spark, folder).version() > 0 and all(
        dimension_table(spark, folder, name).version() for name in DIMENSION_SCHEMAS
    )


def read_star(spark: SparkSession, data_dir: str) -> Star:
    """Read the star schema from ``data_dir``, which holds either a warehouse or the raw inputs.

    Reports give the same result on both. On a warehouse they skip deduplication, which for most
    reports is the only shuffle of order rows.
    """
    if is_warehouse(spark, data_dir):
        return open_warehouse(spark, data_dir)
    return derive_star(spark, data_dir)


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table from :func:`read_star`, for reports that need no dimensions."""
    return read_star(spark, data_dir).fact
