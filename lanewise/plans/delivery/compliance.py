"""Delivery SLA compliance reports and audit samples for carrier reviews."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.domain import LANE_KEYS, ON_TIME_TARGET
from lanewise.functions import measures as m
from lanewise.functions import shipments
from lanewise.functions.arithmetic import ratio_or_zero
from lanewise.functions.dates import month_index
from lanewise.operators.evaluation import evaluate_measures
from lanewise.operators.periods import consecutive_run_id
from lanewise.operators.relational import (
    null_safe_join,
    top_n_per_group,
    add_global_aggregates,
)
from lanewise.operators.star import Star, join_carrier
from lanewise.sources.scratch import keeps_only_result, materialize
from lanewise.sources.warehouse import read_orders, read_star


def delay_share(star: Star, group_cols: Sequence[str] = ("dest_region",)) -> DataFrame:
    """Compute each group's share of late deliveries and its share of all deliveries."""
    groups = evaluate_measures(star, [m.delivered_orders, m.late_orders], group_cols)
    with_totals = add_global_aggregates(
        groups, all_delivered=F.sum("delivered_orders"), all_late=F.sum("late_orders")
    )
    return with_totals.select(
        *groups.columns,
        ratio_or_zero("late_orders", "all_late").alias("delay_share"),
        ratio_or_zero("delivered_orders", "all_delivered").alias("delivery_share"),
    )


def sla_target_gap(star: Star, target: float = ON_TIME_TARGET) -> DataFrame:
    """Compare the on-time rate per region and carrier name with the target.

    A rate equal to the target is not a breach.
    """
    lanes = evaluate_measures(
        star,
        [m.delivered_orders, m.on_time_orders, m.otdr],
        ["dest_region", "carrier_name"],
    )
    return lanes.withColumns(
        {
            "target_gap": F.col("otdr") - target,
            "breach": (F.col("delivered_orders") > 0) & (F.col("otdr") < target),
        }
    )


def sla_breach_streaks(fact: DataFrame, target: float = ON_TIME_TARGET) -> DataFrame:
    """Find streaks of consecutive months in which a lane missed the target.

    A month with no deliveries ends a streak.
    """
    breaches = (
        fact.where(shipments.is_delivered())
        .groupBy(*LANE_KEYS, shipments.order_month().alias("month"))
        .agg(*m.ORDER_TOTALS.columns("delivered_count", "on_time_count"))
        .where(m.otdr(m.ROW_TOTALS) < target)
    )
    return (
        breaches.withColumn(
            "streak", consecutive_run_id(LANE_KEYS, month_index("month"))
        )
        .groupBy(*LANE_KEYS, "streak")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count("*").cast("int").alias("months"),
            *m.build_measure_columns(
                m.delivered_orders, m.otdr, totals=m.ROLLUP_TOTALS
            ),
        )
        .drop("streak")
    )


def penalty_candidates(star: Star, min_days: int = 2) -> DataFrame:
    """Aggregate, per carrier, the orders delivered more than ``min_days`` days late."""
    aggregates = {
        "penalty_orders": m.total_orders(),
        "penalty_sales": m.total_sales(),
        "penalty_shipping_cost": m.total_shipping_cost(),
        "max_delay_days": F.max(shipments.delay_days()),
    }
    totals = (
        star.fact.where(shipments.delay_days() > min_days)
        .groupBy("carrier_id")
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
    )
    return join_carrier(totals, star.carriers, "left").select(
        "carrier_id", "carrier_name", *aggregates
    )


@keeps_only_result
def lane_audit_sample(fact: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Draw a stratified sample of up to ``size`` late orders per lane, with sampling weights.

    Rows are selected by a hash of the order id, so the sample is deterministic for a ``seed``.
    """
    late_orders = materialize(
        fact.where(shipments.is_late()).select(
            "order_id", *LANE_KEYS, "promised_date", "delivered_date"
        )
    )
    lane_sizes = late_orders.groupBy(*LANE_KEYS).agg(
        F.count("*").alias("lane_late_orders")
    )
    sample = top_n_per_group(
        late_orders, LANE_KEYS, [F.xxhash64(F.lit(seed), "order_id"), "order_id"], size
    )
    weight = F.col("lane_late_orders") / F.least("lane_late_orders", F.lit(size))
    return null_safe_join(sample.drop("position"), lane_sizes, LANE_KEYS).withColumn(
        "weight", weight
    )


def run_delay_share_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which destination regions have a disproportionate share of late deliveries."""
    return delay_share(read_star(spark, data_dir))


def run_sla_target_gap(
    spark: SparkSession, data_dir: str, target: float = ON_TIME_TARGET
) -> DataFrame:
    """Compare each region and carrier's on-time rate with the target, and flag breaches."""
    return sla_target_gap(read_star(spark, data_dir), target)


def run_sla_breach_streaks(
    spark: SparkSession, data_dir: str, target: float = ON_TIME_TARGET
) -> DataFrame:
    """Find streaks of consecutive months in which a lane stayed below the on-time target."""
    return sla_breach_streaks(read_orders(spark, data_dir), target)


def run_penalty_candidates(
    spark: SparkSession, data_dir: str, min_days: int = 2
) -> DataFrame:
    """Aggregate each carrier's orders delivered over 48 hours late, as a basis for penalties."""
    return penalty_candidates(read_star(spark, data_dir), min_days)


def run_lane_audit_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample of each lane's late orders for proof-of-delivery audits."""
    return lane_audit_sample(read_orders(spark, data_dir), size, seed)
