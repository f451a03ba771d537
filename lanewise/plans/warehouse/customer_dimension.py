"""Customer dimension from a change feed: SCD Type 1 and Type 2 tables, and point-in-time sales."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.functions import measures as m
from lanewise.operators import changes
from lanewise.operators.relational import first_per_group
from lanewise.sources import schemas
from lanewise.sources.inputs import validate_input_schemas, read_input
from lanewise.sources.scratch import resolve_output_folder, scratch_scope
from lanewise.sources.tables import StoredTable, store
from lanewise.sources.warehouse import dimension_table, read_orders

# Each row stores its update's date and sequence number, so a stale update can't overwrite it.
CURRENT_CUSTOMERS_SCHEMA = schemas.build_schema(
    **schemas.column_types(schemas.CUSTOMER),
    effective_date=schemas.DATE,
    update_seq=schemas.LONG,
    action=schemas.TEXT,
)
_RECENCY_COLUMNS = ("effective_date", "update_seq")


def current_customers_table(spark: SparkSession, warehouse_dir: str) -> StoredTable:
    """Return the customer dimension with its change-tracking columns (null after a full build)."""
    return replace(
        dimension_table(spark, warehouse_dir, "customers"),
        schema=CURRENT_CUSTOMERS_SCHEMA,
    )


@scratch_scope()
def apply_updates(dimension: StoredTable, updates: DataFrame) -> None:
    """Upsert the latest update for each customer, regardless of arrival order."""
    latest = first_per_group(
        updates, ["customer_id"], [F.desc(name) for name in _RECENCY_COLUMNS]
    )
    upserts = changes.with_previous_row(dimension, latest).where(
        changes.is_new_key()
        | (F.struct(*_RECENCY_COLUMNS) > changes.previous(*_RECENCY_COLUMNS))
    )
    if not upserts.isEmpty():
        changes.upsert(dimension, upserts.withColumn("action", changes.upsert_action()))


def build_daily_customer_states(master: DataFrame, updates: DataFrame) -> DataFrame:
    """Return customer attributes per effective date. Master rows have a null ``valid_from``.

    Only the last update of each day is kept, so a customer has at most one state per day.
    """
    daily_updates = first_per_group(
        updates, ["customer_id", "effective_date"], [F.desc("update_seq")]
    )
    return master.withColumn("valid_from", F.lit(None).cast("date")).unionByName(
        daily_updates.select(
            *master.columns, F.col("effective_date").alias("valid_from")
        )
    )


def build_customer_history(master: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of customer segment and region. ``valid_to`` is exclusive."""
    history_window = Window.partitionBy("customer_id").orderBy(
        F.asc_nulls_first("valid_from")
    )
    tracked_attrs = F.struct("segment", "region")
    return (
        build_daily_customer_states(master, updates)
        .withColumn(
            "is_change",
            ~tracked_attrs.eqNullSafe(F.lag(tracked_attrs).over(history_window)),
        )
        .where("is_change")
        .select(
            "customer_id",
            F.row_number().over(history_window).alias("version"),
            "segment",
            "region",
            "valid_from",
            F.lead("valid_from").over(history_window).alias("valid_to"),
        )
    )


def segment_sales_as_of(
    fact: DataFrame, master: DataFrame, updates: DataFrame
) -> DataFrame:
    """Aggregate monthly orders, sales and margin by customer segment as of the order date.

    The as-of join unions daily totals with customer states and forward-fills the state, instead
    of joining each order to all of its customer's states. This limits skew, because even the
    largest customer has at most two rows per day.
    """
    daily_totals = fact.groupBy("customer_id", F.col("order_date").alias("day")).agg(
        *m.ORDER_TOTALS.columns("order_count", "sales_sum", "margin_sum")
    )
    # The struct distinguishes a state row with a null segment from a daily totals row.
    states = build_daily_customer_states(master, updates).select(
        "customer_id",
        F.col("valid_from").alias("day"),
        F.struct("segment").alias("state"),
    )
    as_of_window = (
        Window.partitionBy("customer_id")
        .orderBy(F.asc_nulls_first("day"), F.col("state").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        daily_totals.unionByName(states, allowMissingColumns=True)
        .withColumn(
            "segment", F.last("state", ignorenulls=True).over(as_of_window)["segment"]
        )
        .where(F.col("state").isNull())
        .groupBy("segment", F.trunc("day", "month").alias("month_start"))
        .agg(
            *m.build_measure_columns(
                m.total_orders,
                m.total_sales,
                m.operating_margin,
                totals=m.ROLLUP_TOTALS,
            )
        )
    )


def _read_customer_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_input(spark, data_dir, name)
        for name in ("customer_master", "customer_updates")
    ]


def run_customer_dim_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the customer dimension from a change feed with duplicate and out-of-order updates.

    ``output_dir`` may be a warehouse, whose reports then reflect the changes.
    """
    validate_input_schemas(spark, data_dir, "customer_master", "customer_updates")
    master, updates = _read_customer_inputs(spark, data_dir)
    warehouse_dir = resolve_output_folder(spark, output_dir)
    dimension = current_customers_table(spark, warehouse_dir)
    if not dimension.version():
        dimension_table(spark, warehouse_dir, "customers").replace(master)
    apply_updates(dimension, updates)
    return (
        dimension.read()
        .drop("update_seq")
        .withColumn("action", changes.stored_action())
    )


def run_customer_dim_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each customer's segment and region."""
    validate_input_schemas(spark, data_dir, "customer_master", "customer_updates")
    history = build_customer_history(*_read_customer_inputs(spark, data_dir))
    return store(
        history, f"{resolve_output_folder(spark, output_dir)}/dim_customer_history"
    )


def run_segment_sales_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly sales and margin by customer segment as of the order date."""
    return segment_sales_as_of(
        read_orders(spark, data_dir), *_read_customer_inputs(spark, data_dir)
    )
