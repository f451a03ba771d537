"""Carrier benchmarks: rolling averages, regional rankings and mix-adjusted on-time rates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.domain import LANE_KEYS
from lanewise.functions import measures as m
from lanewise.functions import shipments
from lanewise.functions.arithmetic import ratio
from lanewise.functions.dates import period_start
from lanewise.operators.periods import lookback_window
from lanewise.operators.star import Star, join_product
from lanewise.sources.warehouse import read_orders, read_star


def carrier_trailing_average(fact: DataFrame, days: int = 30) -> DataFrame:
    """Compute lead time and on-time rate over the trailing ``days`` per carrier and order date."""
    daily_totals = fact.groupBy("carrier_id", "order_date").agg(
        *m.ORDER_TOTALS.columns()
    )
    rolling_totals = m.window_totals(
        lookback_window(["carrier_id"], "order_date", days - 1)
    )
    return daily_totals.select(
        "carrier_id",
        "order_date",
        m.total_orders(rolling_totals).alias("window_orders"),
        m.avg_delivery_days(rolling_totals).alias("avg_actual_days"),
        m.otdr(rolling_totals).alias("otdr"),
    )


def carrier_rank_by_region(fact: DataFrame) -> DataFrame:
    """Rank carriers by on-time rate per region and quarter, with the previous quarter's rank."""
    quarterly = (
        fact.where(shipments.is_delivered())
        .dropna(subset=LANE_KEYS)
        .groupBy(
            "dest_region",
            period_start("order_date", "quarter").alias("quarter_start"),
            "carrier_id",
        )
        .agg(*m.build_measure_columns(m.delivered_orders, m.otdr))
    )
    rank_window = Window.partitionBy("dest_region", "quarter_start").orderBy(
        F.desc("otdr")
    )
    ranked = quarterly.withColumns(
        {
            "otdr_rank": F.rank().over(rank_window),
            "best_otdr": F.first("otdr").over(rank_window),
        }
    )
    lane_window = Window.partitionBy(*LANE_KEYS).orderBy("quarter_start")
    is_consecutive = F.lag("quarter_start").over(lane_window) == F.add_months(
        "quarter_start", -3
    )
    return ranked.withColumn(
        "previous_rank", F.when(is_consecutive, F.lag("otdr_rank").over(lane_window))
    )


def carrier_mix_adjusted_otdr(star: Star) -> DataFrame:
    """Compare each carrier's on-time rate with the rate expected for its order mix.

    Orders are stratified by region, category, subcategory and month. An index above 1 means the
    carrier outperforms the all-carrier rate for the same mix, regardless of its difficulty.
    """
    stratum_cols = ["dest_region", "category", "subcategory", "month"]
    stratum_totals = (
        join_product(star.fact.where(shipments.is_delivered()), star.products)
        .withColumn("month", shipments.order_month())
        .groupBy(*stratum_cols, "carrier_id")
        .agg(*m.ORDER_TOTALS.columns("delivered_count", "on_time_count"))
    )
    baseline_otdr = m.otdr(m.window_totals(Window.partitionBy(*stratum_cols)))
    return (
        stratum_totals.withColumn(
            "expected_on_time", F.col("delivered_count") * baseline_otdr
        )
        .groupBy("carrier_id")
        .agg(
            *m.build_measure_columns(
                m.delivered_orders, m.otdr, totals=m.ROLLUP_TOTALS
            ),
            ratio(F.sum("expected_on_time"), F.sum("delivered_count")).alias(
                "expected_otdr"
            ),
        )
        .withColumn("performance_index", ratio("otdr", "expected_otdr"))
    )


def run_carrier_30_day_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's lead time and on-time rate over the trailing 30 calendar days."""
    return carrier_trailing_average(read_orders(spark, data_dir))


def run_carrier_rank_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers by on-time rate within each region and quarter."""
    return carrier_rank_by_region(read_orders(spark, data_dir))


def run_carrier_mix_adjusted_otdr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare carrier on-time rates, adjusted for region, product and month mix."""
    return carrier_mix_adjusted_otdr(read_star(spark, data_dir))
