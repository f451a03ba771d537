"""Builders for the basic and enriched shipment fact tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.domain import MOVING_AVERAGE_ORDERS
from lanewise.functions.arithmetic import rounded_ratio
from lanewise.functions.shipments import actual_days, order_sort_key
from lanewise.operators import cleaning
from lanewise.operators.ordered import with_row_number, with_rolling_aggregates
from lanewise.sources.schemas import BASIC_FACT, ENRICHED_FACT


def with_purchase_sequence(orders: DataFrame) -> DataFrame:
    """Add ``purchase_seq``, numbering each customer's orders by time, including cancelled ones."""
    return with_row_number(orders, ["customer_id"], order_sort_key(), "purchase_seq")


def with_moving_avg_delivery(
    orders: DataFrame,
    window_size: int = MOVING_AVERAGE_ORDERS,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add ``moving_avg_days``: the mean lead time of the carrier's last ``window_size`` orders.

    Undelivered orders count towards the window size but are excluded from the average. ``source``
    may be a table of the same orders that is cheaper to scan.
    """
    windowed_df = with_rolling_aggregates(
        orders,
        ["carrier_id"],
        order_sort_key(),
        window_size,
        source,
        _days=(F.sum, actual_days()),
        _deliveries=(F.count, actual_days()),
    )
    average = rounded_ratio("_days", "_deliveries")
    return windowed_df.withColumn("moving_avg_days", average).drop(
        "_days", "_deliveries"
    )


def with_sequence_columns(orders: DataFrame) -> DataFrame:
    """Add ``purchase_seq`` and ``moving_avg_days``. ``orders`` should be materialized."""
    return with_moving_avg_delivery(with_purchase_sequence(orders), source=orders)


def project_fact(orders: DataFrame, enriched: bool = True) -> DataFrame:
    """Select the fact columns in published schema order, dropping helper and lineage columns."""
    return orders.select(*(ENRICHED_FACT if enriched else BASIC_FACT).names)


def build_enriched_fact(
    staging: DataFrame, arrival: str | None = cleaning.ARRIVAL_COL
) -> DataFrame:
    """Build the 18-column fact table from each order's earliest valid record.

    Includes the purchase sequence and the moving average of delivery days.
    """
    # Recomputing the derived columns is cheaper than carrying them through two shuffles.
    orders = cleaning.materialize_clean_orders(staging, arrival)
    return project_fact(cleaning.derive_columns(with_sequence_columns(orders)))


def build_basic_fact(
    staging: DataFrame, arrival: str = cleaning.ARRIVAL_COL
) -> DataFrame:
    """Build the 16-column fact table from the first record received for each order.

    Deduplication runs before validation, so an order whose first record is invalid is dropped. A
    missing status is not filled in.
    """
    valid_df = cleaning.get_valid_records(cleaning.dedup_first_seen(staging, arrival))
    return project_fact(cleaning.derive_columns(valid_df), enriched=False)
