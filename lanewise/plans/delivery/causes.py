"""Root cause analysis of late deliveries by lane, slice, factor and product."""

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.domain import LANE_KEYS
from lanewise.functions import measures as m
from lanewise.functions import shipments
from lanewise.functions.arithmetic import ratio, ratio_or_zero
from lanewise.functions.dates import iso_weekday
from lanewise.operators.effects import fit_effects
from lanewise.operators.relational import top_n_rows, add_global_aggregates
from lanewise.operators.star import Star, join_star
from lanewise.sources.scratch import keeps_only_result, materialize
from lanewise.sources.warehouse import read_orders, read_star

HOTSPOT_ATTRIBUTES = ("carrier_id", "dest_region", "subcategory", "segment", "weekday")


def otdr_change_decomposition(fact: DataFrame, before: int, after: int) -> DataFrame:
    """Decompose the change in the overall on-time rate between two years by lane.

    ``rate_effect`` comes from the change in a lane's on-time rate, and ``mix_effect`` from the
    change in its share of volume. Summed over all lanes, the two equal the total change.
    """
    years = (before, after)
    year = F.year("order_date")
    on_time = shipments.is_on_time()
    lanes = (
        fact.where(shipments.is_delivered() & year.isin(*years))
        .groupBy(*LANE_KEYS)
        .agg(
            *[F.count_if(year == y).alias(f"delivered_{y}") for y in years],
            *[F.count_if((year == y) & on_time).alias(f"on_time_{y}") for y in years],
        )
    )
    share = {y: ratio_or_zero(f"delivered_{y}", f"all_{y}") for y in years}
    rate = {y: ratio_or_zero(f"on_time_{y}", f"delivered_{y}") for y in years}

    def compute_effect(factor: dict[int, Column], weight: dict[int, Column]) -> Column:
        return (factor[after] - factor[before]) * (weight[before] + weight[after]) / 2

    totals = {f"all_{y}": F.sum(f"delivered_{y}") for y in years}
    return add_global_aggregates(lanes, **totals).select(
        *LANE_KEYS,
        *[share[y].alias(f"share_{y}") for y in years],
        *[rate[y].alias(f"otdr_{y}") for y in years],
        compute_effect(rate, share).alias("rate_effect"),
        compute_effect(share, rate).alias("mix_effect"),
    )


@keeps_only_result
def delay_hotspot_search(star: Star, depth: int = 3, top: int = 50) -> DataFrame:
    """Return the slices with the most excess late deliveries relative to the overall late rate.

    A slice groups by up to ``depth`` of ``HOTSPOT_ATTRIBUTES``. Orders are aggregated once at the
    finest grain (all attributes), and the slices are rolled up from those counts.
    """
    attributes = HOTSPOT_ATTRIBUTES
    base_counts = materialize(
        join_star(star, ["subcategory", "segment"])
        .where(shipments.is_delivered())
        .withColumn("weekday", iso_weekday("order_date"))
        .groupBy(*attributes)
        .agg(*m.ORDER_TOTALS.columns("delivered_count", "late_count"))
    )
    subsets = [
        list(c) for size in range(1, depth + 1) for c in combinations(attributes, size)
    ]
    null_count = sum(F.col(name).isNull().cast("int") for name in attributes)
    slices = (
        base_counts.groupingSets(subsets, *attributes)
        .agg(
            F.bit_count(F.grouping_id()).alias("open_attributes"),
            *m.build_measure_columns(
                m.delivered_orders, m.late_orders, totals=m.ROLLUP_TOTALS
            ),
        )
        .where(null_count == F.col("open_attributes"))
    )

    # Scale the excess by total deliveries to keep it an integer, so ties compare exactly.
    total_delivered, total_late = (
        base_counts.agg(F.sum(name).cast("decimal(18,0)")).scalar()
        for name in ("delivered_count", "late_count")
    )
    scaled_excess = (
        F.col("late_orders") * total_delivered - F.col("delivered_orders") * total_late
    )
    scored = slices.withColumns(
        {"scaled": scaled_excess, "excess_late": ratio(scaled_excess, total_delivered)}
    )
    return top_n_rows(scored, [F.desc("scaled"), *attributes], top).drop(
        "open_attributes", "scaled"
    )


def delay_effect_attribution(fact: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Estimate carrier, region and product effects on delay probability, holding the others fixed.

    ``penalty`` is the regularization strength. It shrinks each effect as much as that many average
    orders would, which avoids overfitting products with few deliveries.
    """
    delay = shipments.delay_days()
    deliveries = fact.where(shipments.is_delivered() & delay.isNotNull())
    effects = fit_effects(
        deliveries,
        ["carrier_id", "dest_region"],
        "product_id",
        (delay > 0).cast("int"),
        penalty,
    )
    return effects.withColumnsRenamed({"rows": "total_orders", "mean": "late_rate"})


def approx_top_late_products(fact: DataFrame, share: float = 0.005) -> DataFrame:
    """Find products with at least ``share`` of late deliveries, using a frequent-items sketch.

    There are no false negatives, and no product below 80% of ``share`` is returned. The sketch has
    a fixed size, which avoids a shuffle by product; its count error is under 10% of ``share``.
    """
    cutoff = 0.9 * share
    top_k = math.ceil(1 / (0.8 * share))
    max_items_tracked = math.ceil(50 / share)
    late_orders = fact.where(shipments.is_late()).dropna(subset="product_id")
    frequent_items = F.call_function(
        "approx_top_k", F.col("product_id"), F.lit(top_k), F.lit(max_items_tracked)
    )
    return (
        late_orders.agg(
            frequent_items.alias("frequent"), F.count("*").alias("all_late_orders")
        )
        .select(
            F.inline("frequent").alias("product_id", "late_orders"), "all_late_orders"
        )
        .where(F.col("late_orders") >= cutoff * F.col("all_late_orders"))
    )


def run_otdr_change_decomposition(
    spark: SparkSession, data_dir: str, before: int = 2024, after: int = 2025
) -> DataFrame:
    """Decompose the on-time rate change between two years into rate and mix effects per lane."""
    return otdr_change_decomposition(read_orders(spark, data_dir), before, after)


def run_delay_hotspot_search(
    spark: SparkSession, data_dir: str, depth: int = 3, top: int = 50
) -> DataFrame:
    """Search combinations of order attributes for the slices with the most excess delays."""
    return delay_hotspot_search(read_star(spark, data_dir), depth, top)


def run_delay_effect_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the separate effects of carriers, regions and products on late deliveries."""
    return delay_effect_attribution(read_orders(spark, data_dir))


def run_approx_top_late_products(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find the products that account for at least a given share of all late deliveries."""
    return approx_top_late_products(read_orders(spark, data_dir), share)
