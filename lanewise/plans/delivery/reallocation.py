"""What-if analysis and optimization of the on-time rate by reallocating carrier volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.domain import LANE_KEYS
from lanewise.functions import measures as m
from lanewise.functions import shipments
from lanewise.operators.allocation import best_allocation
from lanewise.operators.relational import add_global_aggregates
from lanewise.sources.warehouse import read_orders

MOVABLE_SHARE = 0.2


def _compute_lane_on_time_rates(fact: DataFrame) -> DataFrame:
    return (
        fact.where(shipments.is_delivered())
        .groupBy(*LANE_KEYS)
        .agg(*m.build_measure_columns(m.delivered_orders, m.on_time_orders, m.otdr))
    )


def reallocation_impact(
    fact: DataFrame,
    region: str | None = None,
    source: str | None = None,
    target: str | None = None,
    share: float = MOVABLE_SHARE,
) -> DataFrame:
    """Project the overall on-time rate if ``share`` of a lane moved to another carrier in its region.

    Returns one row per possible move, optionally filtered by ``region``, ``source`` and ``target``.
    The self-join runs on lane aggregates, so its size doesn't grow with the number of orders.
    """
    lanes = add_global_aggregates(
        _compute_lane_on_time_rates(fact),
        all_delivered=F.sum("delivered_orders"),
        current_otdr=F.sum("on_time_orders") / F.sum("delivered_orders"),
    ).dropna(subset=LANE_KEYS)
    source_lanes = lanes.withColumnsRenamed(
        {"carrier_id": "source_carrier_id", "otdr": "source_otdr"}
    )
    target_lanes = lanes.select(
        "dest_region",
        F.col("carrier_id").alias("target_carrier_id"),
        F.col("otdr").alias("target_otdr"),
    )
    moves = source_lanes.join(target_lanes, "dest_region").where(
        F.col("source_carrier_id") != F.col("target_carrier_id")
    )
    filters = {
        "dest_region": region,
        "source_carrier_id": source,
        "target_carrier_id": target,
    }
    for name, value in filters.items():
        if value is not None:
            moves = moves.where(F.col(name) == value)

    moved_orders = share * F.col("delivered_orders")
    otdr_delta = (
        moved_orders
        * (F.col("target_otdr") - F.col("source_otdr"))
        / F.col("all_delivered")
    )
    return moves.select(
        *filters,
        "source_otdr",
        "target_otdr",
        moved_orders.alias("moved_orders"),
        "current_otdr",
        (F.col("current_otdr") + otdr_delta).alias("projected_otdr"),
    )


def optimize_carrier_volumes(
    fact: DataFrame,
    movable: float = MOVABLE_SHARE,
    growth: float = 0.2,
    min_orders: int = 30,
) -> DataFrame:
    """Compute the volume per lane that maximizes on-time deliveries.

    Each region's total is fixed, a lane loses at most the ``movable`` share of its volume, and a
    carrier grows by at most ``growth``. Lanes with fewer than ``min_orders`` deliveries are
    excluded because their on-time rate is unreliable.
    """
    delivered = F.col("delivered_orders")
    lanes = _compute_lane_on_time_rates(fact.dropna(subset=LANE_KEYS)).where(
        delivered >= min_orders
    )
    allocation = best_allocation(
        lanes.withColumns(
            {
                "value": F.col("otdr"),
                "supply": delivered * float(movable),
                "room": delivered * float(movable + growth),
            }
        )
    )
    planned = delivered - F.col("supply") + F.col("assigned")
    return allocation.select(
        *LANE_KEYS, "delivered_orders", "otdr", planned.alias("planned_orders")
    )


def run_reallocation_impact(
    spark: SparkSession,
    data_dir: str,
    region: str | None = None,
    source: str | None = None,
    target: str | None = None,
    share: float = MOVABLE_SHARE,
) -> DataFrame:
    """Estimate the overall on-time rate after moving part of a lane's volume to another carrier."""
    return reallocation_impact(
        read_orders(spark, data_dir), region, source, target, share
    )


def run_carrier_volume_optimum(
    spark: SparkSession,
    data_dir: str,
    movable: float = MOVABLE_SHARE,
    growth: float = 0.2,
) -> DataFrame:
    """Reallocate volume among carriers across all regions to maximize on-time deliveries."""
    return optimize_carrier_volumes(read_orders(spark, data_dir), movable, growth)
