"""Open order backlog per carrier: daily snapshots and a prioritized queue of overdue orders."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.domain import REPORTING_PERIOD, REPORTING_DATE, DateRange
from lanewise.functions import shipments
from lanewise.functions.arithmetic import MONEY_TOTAL_TYPE, coalesce_zero
from lanewise.operators.cleaning import clean_orders_where
from lanewise.operators.ordered import with_row_number
from lanewise.operators.periods import fill_missing_periods
from lanewise.operators.star import join_customer
from lanewise.sources.inputs import read_input
from lanewise.sources.scratch import materialize
from lanewise.sources.warehouse import derive_star, read_orders


def open_backlog_daily(
    fact: DataFrame, period: DateRange = REPORTING_PERIOD
) -> DataFrame:
    """Compute end-of-day open orders, overdue orders and open sales per carrier.

    To avoid exploding each order into one row per open day, an order emits at most three delta
    events (placed, overdue and delivered). The snapshot is the running sum of those deltas.
    """
    order_date = F.col("order_date")
    delivered_date = F.col("delivered_date")
    promised_date = F.col("promised_date")
    overdue_date = F.when(
        promised_date.isNotNull(), F.greatest(F.date_add(promised_date, 1), order_date)
    )

    def open_flag(day: Column) -> Column:
        return (
            day.isNotNull() & (delivered_date.isNull() | (delivered_date > day))
        ).cast("int")

    def build_event(day: Column, open_delta: Column, overdue_delta: Column) -> Column:
        return F.struct(
            day.alias("day"), open_delta.alias("opened"), overdue_delta.alias("overdue")
        )

    events = F.array(
        build_event(order_date, open_flag(order_date), F.lit(0)),
        build_event(overdue_date, F.lit(0), open_flag(overdue_date)),
        build_event(delivered_date, -open_flag(order_date), -open_flag(overdue_date)),
    )
    # Clamp earlier events to the period start. Later ones add nothing but keep the carrier listed.
    occurs_by_period_end = F.col("day") <= F.lit(period.last)
    effective_date = F.greatest(
        F.when(occurs_by_period_end, F.col("day")), F.lit(period.first)
    )
    deltas = {
        "open_orders": F.col("opened"),
        "overdue_orders": F.col("overdue"),
        "open_sales": F.col("opened") * F.col("sales_amount"),
    }
    daily_deltas = (
        fact.where(~shipments.is_cancelled())
        .select("carrier_id", "sales_amount", F.inline(events))
        .groupBy("carrier_id", effective_date.alias("date"))
        .agg(
            *[
                F.sum(F.when(occurs_by_period_end, delta)).alias(name)
                for name, delta in deltas.items()
            ]
        )
    )
    running_window = Window.partitionBy("carrier_id").orderBy("date")
    return (
        fill_missing_periods(daily_deltas, ["carrier_id"], "day", period, "date")
        .withColumns(
            {name: coalesce_zero(F.sum(name).over(running_window)) for name in deltas}
        )
        .withColumn("open_sales", F.col("open_sales").cast(MONEY_TOTAL_TYPE))
    )


def _is_overdue(as_of: date) -> Column:
    as_of_date = F.lit(as_of)
    delivered_date = F.col("delivered_date")
    return (
        F.coalesce(delivered_date > as_of_date, F.lit(True))
        & ~shipments.is_cancelled()
        & (F.col("promised_date") < as_of_date)
        & (F.col("order_date") <= as_of_date)
    )


def overdue_order_queue(
    orders: DataFrame, customers: DataFrame, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Rank undelivered overdue orders per carrier by earliest promised date, then highest sales."""
    overdue_orders = orders.where(_is_overdue(as_of)).select(
        "order_id",
        "carrier_id",
        "customer_id",
        "promised_date",
        "sales_amount",
        "ingest_seq",
    )
    queue = join_customer(materialize(overdue_orders), customers).select(
        "order_id",
        "carrier_id",
        "customer_id",
        "segment",
        "promised_date",
        "sales_amount",
        F.datediff(F.lit(as_of), "promised_date").alias("days_overdue"),
        "ingest_seq",
    )
    sort_keys = ["promised_date", -F.col("sales_amount"), "ingest_seq"]
    ranked = with_row_number(
        materialize(queue), ["carrier_id"], sort_keys, "queue_position"
    )
    return ranked.drop("ingest_seq")


def run_open_backlog_daily(
    spark: SparkSession, data_dir: str, period: DateRange = REPORTING_PERIOD
) -> DataFrame:
    """Build a daily snapshot of open orders, overdue orders and open sales per carrier."""
    return open_backlog_daily(read_orders(spark, data_dir), period)


def run_overdue_order_queue(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """List each carrier's overdue orders, ranked by follow-up priority."""
    orders = clean_orders_where(
        read_input(spark, data_dir, "staging_shipments"), _is_overdue(as_of)
    )
    return overdue_order_queue(orders, derive_star(spark, data_dir).customers, as_of)
