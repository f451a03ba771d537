"""Star schema and joins for its four many-to-one relationships.

None of these joins uses a broadcast hint. Spark broadcasts a dimension if its files are small
enough; larger ones are shuffled, and adaptive query execution splits the skewed partitions. The
customer dimension is always shuffled: millions of rows compress to a few megabytes of Parquet,
but would take hundreds of megabytes of memory in every task if broadcast.
"""

from collections.abc import Callable, Iterable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.domain import CALENDAR, DateRange
from lanewise.functions.dates import in_date_range
from lanewise.operators.dimensions import build_calendar_dim
from lanewise.sources import schemas

# Partition column of the stored fact table, derived from the year of order_date.
ORDER_YEAR = "order_year"


class Star:
    """A fact table and its dimensions, each loaded lazily by name through ``open_table``."""

    def __init__(
        self, open_table: Callable[[str], DataFrame], span: DateRange = CALENDAR
    ):
        self._open_table = open_table
        self.span = span

    @classmethod
    def of(
        cls, fact: DataFrame, span: DateRange = CALENDAR, **dimensions: DataFrame
    ) -> "Star":
        """Build a star from ``fact`` and any of ``customers``, ``products`` and ``carriers``."""
        tables = {
            "fact": fact,
            "calendar": build_calendar_dim(fact.sparkSession, span),
            **dimensions,
        }
        return cls(tables.__getitem__, span)

    def with_fact(self, fact: DataFrame) -> "Star":
        """Return a star with the same dimensions and a new fact table, such as a filtered one."""
        return Star(
            lambda name: fact if name == "fact" else getattr(self, name), self.span
        )

    def with_span(self, span: DateRange) -> "Star":
        """Return a star with the same tables and a calendar dimension covering ``span``."""
        calendar = build_calendar_dim(self.fact.sparkSession, span)
        return Star(
            lambda name: calendar if name == "calendar" else getattr(self, name), span
        )

    @cached_property
    def fact(self) -> DataFrame:
        """Fact table, with one row per order."""
        return self._open_table("fact")

    @cached_property
    def customers(self) -> DataFrame:
        """Customer dimension, with one row per customer_id."""
        return self._open_table("customers")

    @cached_property
    def products(self) -> DataFrame:
        """Product dimension, with one row per product_id."""
        return self._open_table("products")

    @cached_property
    def carriers(self) -> DataFrame:
        """Carrier dimension, with one row per carrier_id."""
        return self._open_table("carriers")

    @cached_property
    def calendar(self) -> DataFrame:
        """Calendar dimension, with one row per day of ``span``."""
        return self._open_table("calendar")


def filter_by_order_date(fact: DataFrame, date_range: DateRange) -> DataFrame:
    """Filter orders to ``date_range``, pruning year partitions on the stored fact table."""
    if ORDER_YEAR in fact.columns:
        fact = fact.where(
            F.col(ORDER_YEAR).between(date_range.first.year, date_range.last.year)
        )
    return fact.where(in_date_range("order_date", date_range))


def join_carrier(fact: DataFrame, carriers: DataFrame, how: str = "inner") -> DataFrame:
    """Join the carrier name and SLA. The default inner join drops orders with unknown carriers."""
    return fact.join(carriers, "carrier_id", how)


def join_customer(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join the customer attributes, which are null for unknown customers."""
    # A shuffle hash join builds on customers and streams the orders, so skewed keys need no sort.
    return fact.join(customers.hint("shuffle_hash"), "customer_id", "left")


def join_product(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Left join the product attributes, which are null for unknown products."""
    return fact.join(products, "product_id", "left")


def join_calendar(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Left join the calendar attributes on order date; they are null for out-of-range dates."""
    return fact.join(calendar, F.col("order_date") == F.col("date"), "left")


def join_star(star: Star, columns: Iterable[str]) -> DataFrame:
    """Left join the fact table to only the dimensions needed for ``columns``."""
    df = star.fact
    dim_cols = set(columns) - set(df.columns)
    # Apply the joins that may shuffle first, while the fact rows are still narrow.
    if dim_cols & set(schemas.PRODUCT.names):
        df = join_product(df, star.products)
    if dim_cols & set(schemas.CUSTOMER.names):
        df = join_customer(df, star.customers)
    if dim_cols & set(schemas.CALENDAR.names):
        df = join_calendar(df, star.calendar)
    if dim_cols & set(schemas.CARRIER.names):
        df = join_carrier(df, star.carriers, "left")
    unknown_cols = sorted(dim_cols - set(df.columns))
    if unknown_cols:
        raise ValueError(f"The star has no column {', '.join(unknown_cols)}")
    return df


def promised_date(
    fact: DataFrame, carriers: DataFrame, output_col: str = "promised_date"
) -> DataFrame:
    """Set ``output_col`` to the order date plus the carrier's SLA, or null if there is no SLA."""
    with_sla = join_carrier(fact, carriers.select("carrier_id", "sla_days"), "left")
    return with_sla.withColumn(output_col, F.date_add("order_date", "sla_days")).drop(
        "sla_days"
    )
