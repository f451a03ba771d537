"""Streaming daily trend of each carrier's moving average delivery time.

A window never includes more than the last 30 orders of any day, so the trend table retains only
those per carrier and day and computes all averages from them. New orders are ranked against their
day's retained orders. The orders table is scanned only to refill a day that was at the 30-order
limit when one of its retained orders was retracted.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lanewise.domain import MOVING_AVERAGE_ORDERS
from lanewise.functions.arithmetic import rounded_ratio
from lanewise.functions.shipments import order_sort_key
from lanewise.operators.relational import (
    build_range_filter,
    null_safe_join,
    top_n_per_group,
)
from lanewise.sources import schemas
from lanewise.sources.scratch import materialize, resolve_output_folder
from lanewise.sources.tables import SIGN_COLUMN, StoredTable
from lanewise.streaming.feed import AVAILABLE_NOW, TriggerConfig, read_input_stream
from lanewise.streaming.orders import (
    deduplicate_order_stream,
    orders_table,
    upsert_orders,
)
from lanewise.streaming.state import for_each_update_batch

_CARRIER_DAY_KEY = ("carrier_id", "order_date")
_RECENT_ORDER_COLUMNS = ("last_order_ids", "last_lead_times")

TREND_SCHEMA = schemas.build_schema(
    carrier_id=schemas.TEXT,
    order_date=schemas.DATE,
    window_orders=schemas.LONG,
    moving_avg_days=schemas.DOUBLE,
    last_order_ids=ArrayType(schemas.TEXT),
    last_lead_times=ArrayType(schemas.INT),
)


def last_lead_times(orders_df: DataFrame) -> DataFrame:
    """Collect the ids and lead times of the latest orders per carrier and day, newest first."""
    newest_first = [F.desc(key) for key in order_sort_key()]
    sorted_orders = F.sort_array(
        F.collect_list(F.struct("position", "order_id", "actual_days"))
    )
    return (
        top_n_per_group(
            orders_df, _CARRIER_DAY_KEY, newest_first, MOVING_AVERAGE_ORDERS
        )
        .groupBy(*_CARRIER_DAY_KEY)
        .agg(
            sorted_orders["order_id"].alias("last_order_ids"),
            sorted_orders["actual_days"].alias("last_lead_times"),
        )
    )


def add_moving_average(daily_df: DataFrame) -> DataFrame:
    """Add the average lead time of the last N orders as of each day; they span at most N daily rows."""
    lookback_window = (
        Window.partitionBy("carrier_id")
        .orderBy(F.desc("order_date"))
        .rowsBetween(Window.currentRow, MOVING_AVERAGE_ORDERS - 1)
    )
    lead_times = F.flatten(F.collect_list("last_lead_times").over(lookback_window))
    non_null_lead_times = F.array_compact("window")
    total_days = F.aggregate(
        non_null_lead_times, F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return daily_df.withColumn(
        "window", F.slice(lead_times, 1, MOVING_AVERAGE_ORDERS)
    ).withColumns(
        {
            "window_orders": F.size("window").cast("long"),
            "moving_avg_days": rounded_ratio(total_days, F.size(non_null_lead_times)),
        }
    )


def update_trend(trend: StoredTable, orders: StoredTable, version: int) -> None:
    """Update the trend table with the changes to ``orders`` from ``version - 1`` to ``version``."""
    if trend.has_reached(version):
        return
    changes_df = orders.changes(version - 1, version)
    columns = [*_CARRIER_DAY_KEY, "order_id", "actual_days"]
    added_df = changes_df.where(F.col(SIGN_COLUMN) > 0).select(*columns)
    removed_df = changes_df.where(F.col(SIGN_COLUMN) < 0).select(
        *_CARRIER_DAY_KEY, "order_id", F.lit(True).alias("left")
    )
    is_full = F.size("last_order_ids") == MOVING_AVERAGE_ORDERS
    retained_df = trend.read().select(
        *_CARRIER_DAY_KEY, F.inline(F.arrays_zip(*_RECENT_ORDER_COLUMNS)), is_full
    )
    retained_df = null_safe_join(
        retained_df.toDF(*columns, "full"),
        removed_df,
        [*_CARRIER_DAY_KEY, "order_id"],
        "left",
    )

    candidates_df = (
        retained_df.where(F.col("left").isNull()).select(*columns).union(added_df)
    )
    refill_keys_df = materialize(
        retained_df.where(F.col("left") & F.col("full"))
        .select(*_CARRIER_DAY_KEY)
        .distinct()
    )
    if not refill_keys_df.isEmpty():
        pruned_df = (
            orders.read()
            .where(build_range_filter(refill_keys_df, "order_date"))
            .select(*columns)
        )
        refilled_df = null_safe_join(
            pruned_df, refill_keys_df, _CARRIER_DAY_KEY, "left_semi"
        )
        candidates_df = null_safe_join(
            candidates_df, refill_keys_df, _CARRIER_DAY_KEY, "left_anti"
        ).union(refilled_df)
    trend.replace(add_moving_average(last_lead_times(candidates_df)), version)


def run_stream_carrier_moving_average(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the daily trend of each carrier's 30-order moving average delivery time."""
    folder = f"{resolve_output_folder(spark, output_dir)}/live_trend"
    orders = orders_table(spark, folder, "carrier_id", "actual_days")
    trend = StoredTable(spark, f"{folder}/report", TREND_SCHEMA)

    def process_batch(batch_df: DataFrame, version: int) -> None:
        upsert_orders(orders, batch_df, version)
        update_trend(trend, orders, version)

    records_df = read_input_stream(spark, data_dir, "staging_shipments", trigger)
    for_each_update_batch(
        deduplicate_order_stream(records_df, orders), folder, trigger, process_batch
    )
    return trend.read().drop(*_RECENT_ORDER_COLUMNS)
