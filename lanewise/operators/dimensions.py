"""Builders for the four dimension tables of the star schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanewise.domain import CALENDAR, DateRange
from lanewise.functions.arithmetic import as_column
from lanewise.sources import schemas


def _conform_to_schema(
    source: DataFrame, schema: StructType, mapping: dict[str, Column | str]
) -> DataFrame:
    unknown_columns = sorted(set(mapping) - set(schema.names))
    if unknown_columns:
        raise ValueError(f"The dimension has no column {', '.join(unknown_columns)}")
    return source.select(
        *[
            as_column(mapping.get(f.name, f.name)).cast(f.dataType).alias(f.name)
            for f in schema
        ]
    )


def customer_dim(source: DataFrame, **mapping: Column | str) -> DataFrame:
    """Build the customer dimension: segment, region and tenure per customer.

    ``mapping`` supplies the columns that ``source`` lacks or names differently, as in
    ``customer_dim(accounts, customer_id=prefixed_key("CT-", "number"), segment="tier")``.
    """
    return _conform_to_schema(source, schemas.CUSTOMER, mapping)


def product_dim(source: DataFrame, **mapping: Column | str) -> DataFrame:
    """Build the product dimension: category, subcategory, list price and cost per product.

    See :func:`customer_dim` for ``mapping``.
    """
    return _conform_to_schema(source, schemas.PRODUCT, mapping)


def carrier_dim(source: DataFrame, **mapping: Column | str) -> DataFrame:
    """Build the carrier dimension: name and delivery SLA in days per carrier.

    See :func:`customer_dim` for ``mapping``.
    """
    return _conform_to_schema(source, schemas.CARRIER, mapping)


def calendar_attributes(day: Column) -> dict[str, Column]:
    """Return the calendar columns for ``day``. ``year`` is the calendar year, not the ISO year."""
    return {
        "date": day,
        "year": F.year(day),
        "quarter": F.quarter(day),
        "month": F.month(day),
        "month_name": F.date_format(day, "MMMM"),
        "iso_week": F.weekofyear(day),
        "day_name": F.date_format(day, "EEEE"),
    }


def build_calendar_dim(spark: SparkSession, span: DateRange = CALENDAR) -> DataFrame:
    """Build the calendar dimension with one row per day of ``span``."""
    offsets_df = spark.range(max((span.last - span.first).days + 1, 0), numPartitions=1)
    day = F.date_add(F.lit(span.first), F.col("id").cast("int"))
    return offsets_df.withColumns(calendar_attributes(day)).drop("id")
