"""Streaming dashboard metrics.

Each micro-batch is upserted into an orders table, and only the resulting changes are applied to
the stored totals. A superseded record is retracted from the carrier or month it was counted in.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.domain import CALENDAR, DateRange
from lanewise.functions import measures as m
from lanewise.functions.dates import in_date_range
from lanewise.functions.shipments import order_month
from lanewise.operators.changes import IncrementalTotals
from lanewise.operators.star import join_carrier, join_customer
from lanewise.sources.inputs import read_input
from lanewise.sources.scratch import resolve_output_folder
from lanewise.streaming.feed import AVAILABLE_NOW, TriggerConfig, read_input_stream
from lanewise.streaming.orders import (
    deduplicate_order_stream,
    orders_table,
    upsert_orders,
)
from lanewise.streaming.publishing import maintain_report


def build_scorecard(totals: DataFrame, carriers: DataFrame) -> DataFrame:
    """Roll up totals per carrier ID into service measures and sales per carrier name."""
    service_measures = (
        m.total_orders,
        m.delivered_orders,
        m.on_time_orders,
        m.late_orders,
        m.otdr,
    )
    return (
        join_carrier(totals, carriers, "left")
        .groupBy("carrier_name")
        .agg(
            *m.build_measure_columns(
                *service_measures, m.total_sales, totals=m.ROLLUP_TOTALS
            )
        )
    )


def sales_to_date(totals: DataFrame) -> DataFrame:
    """Compute monthly and year-to-date metrics from totals per segment and calendar month."""
    year_window = Window.partitionBy("segment", F.year("month_start"))
    ytd_totals = m.window_totals(year_window.orderBy("month_start"))
    return totals.dropna(subset="month_start").select(
        "segment",
        "month_start",
        m.total_sales(m.ROW_TOTALS).alias("sales"),
        m.total_sales(ytd_totals).alias("sales_ytd"),
        m.operating_margin(ytd_totals).alias("margin_ytd"),
    )


def run_stream_carrier_scorecard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the carrier KPIs, counting each order once."""
    folder = f"{resolve_output_folder(spark, output_dir)}/live_scorecard"
    orders = orders_table(
        spark,
        folder,
        "carrier_id",
        "promised_date",
        "delivered_date",
        "status",
        "sales_amount",
    )
    totals = IncrementalTotals(
        orders,
        f"{folder}/totals",
        {"carrier_id": "carrier_id"},
        ["delivered_count", "on_time_count", "late_count", "sales_sum"],
    )
    return maintain_report(
        deduplicate_order_stream(
            read_input_stream(spark, data_dir, "staging_shipments", trigger), orders
        ),
        folder,
        trigger,
        store=lambda batch_df, version: upsert_orders(orders, batch_df, version),
        totals=totals,
        report=lambda df: build_scorecard(
            df, read_input(spark, data_dir, "carrier_master")
        ),
    )


def run_stream_sales_ytd(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
    date_range: DateRange = CALENDAR,
) -> DataFrame:
    """Incrementally update monthly and year-to-date sales and margin per customer segment.

    Each order is stored with its customer's segment at ingestion time, so that it can be retracted
    from that segment even if the customer master has changed since.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/live_sales"
    orders = orders_table(
        spark, folder, "customer_id", "segment", "sales_amount", "margin"
    )
    totals = IncrementalTotals(
        orders,
        f"{folder}/totals",
        {
            "segment": "segment",
            "month_start": F.when(
                in_date_range("order_date", date_range), order_month()
            ),
        },
        ["sales_sum", "margin_sum", "margin_count"],
    )

    def write_batch(batch_df: DataFrame, version: int) -> None:
        customers = read_input(spark, data_dir, "customer_master")
        upsert_orders(orders, join_customer(batch_df, customers), version)

    records = read_input_stream(spark, data_dir, "staging_shipments", trigger)
    return maintain_report(
        deduplicate_order_stream(records, orders),
        folder,
        trigger,
        write_batch,
        totals,
        sales_to_date,
    )
