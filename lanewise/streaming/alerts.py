"""Alerts for lanes whose recent on-time delivery rate is below target."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.domain import LANE_KEYS, ON_TIME_TARGET
from lanewise.functions import measures as m
from lanewise.functions.shipments import is_delivered
from lanewise.operators import changes
from lanewise.operators.cleaning import get_valid_records
from lanewise.sources.scratch import resolve_output_folder
from lanewise.sources.tables import StoredTable
from lanewise.streaming.feed import AVAILABLE_NOW, TriggerConfig, read_input_stream
from lanewise.streaming.publishing import maintain_report
from lanewise.streaming.state import BATCH_MARK_COLUMN, batch_mark

# Deduplication key for deliveries.
DELIVERY_COLUMNS = ("order_id", *LANE_KEYS, "promised_date", "delivered_date")


def deduplicate_deliveries(records: DataFrame) -> DataFrame:
    """Emit each delivery in a raw record stream once, in the first micro-batch that contains it."""
    delivered = get_valid_records(records).where(
        is_delivered() & F.col("delivered_date").isNotNull()
    )
    grouped = delivered.select(*DELIVERY_COLUMNS, "status", batch_mark()).groupBy(
        *DELIVERY_COLUMNS, "status"
    )
    return (
        grouped.agg(F.min(BATCH_MARK_COLUMN).alias(BATCH_MARK_COLUMN))
        .where(F.col(BATCH_MARK_COLUMN) == batch_mark())
        .drop(BATCH_MARK_COLUMN)
    )


def add_deliveries(table: StoredTable, deliveries: DataFrame, version: int) -> None:
    """Append new deliveries to the table."""
    table.apply(deliveries, version=version)


def sliding_alerts(
    daily: DataFrame, days: int = 7, target: float = ON_TIME_TARGET
) -> DataFrame:
    """Compute each lane's on-time rate and alert flag per sliding window from its daily totals."""
    window_starts = F.sequence(F.date_sub("delivered_date", days - 1), "delivered_date")
    return (
        daily.withColumn("window_start", F.explode(window_starts))
        .groupBy("window_start", *LANE_KEYS)
        .agg(
            m.delivered_orders(m.ROLLUP_TOTALS).alias("deliveries"),
            m.on_time_orders(m.ROLLUP_TOTALS).alias("on_time_deliveries"),
            m.otdr(m.ROLLUP_TOTALS).alias("otdr"),
        )
        .withColumn("alert", F.col("otdr") < target)
    )


def run_stream_lane_sla_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
    target: float = ON_TIME_TARGET,
) -> DataFrame:
    """Monitor each lane's on-time rate over sliding seven-day windows and alert below target."""
    folder = f"{resolve_output_folder(spark, output_dir)}/live_alerts"
    stream = deduplicate_deliveries(
        read_input_stream(spark, data_dir, "staging_shipments", trigger)
    )
    deliveries = StoredTable(spark, f"{folder}/deliveries", stream.schema)
    daily_totals = changes.IncrementalTotals(
        deliveries,
        f"{folder}/totals",
        {name: name for name in (*LANE_KEYS, "delivered_date")},
        ["delivered_count", "on_time_count"],
    )
    write_batch = partial(add_deliveries, deliveries)
    build_report = partial(sliding_alerts, target=target)
    return maintain_report(
        stream, folder, trigger, write_batch, daily_totals, build_report
    )
