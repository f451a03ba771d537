"""Standard KPI reports: carrier scorecard, regional bottlenecks and monthly growth.

Unlike the dashboard measures, these derive on-time status from dates alone, count only orders
with a non-null ID, exclude unknown carriers and round to two decimal places.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.functions import shipments
from lanewise.functions.arithmetic import money_sum, rounded_ratio
from lanewise.operators.star import Star, join_carrier
from lanewise.sources.warehouse import read_orders, read_star

SCORECARD_VIEW = "carrier_scorecard"
BOTTLENECKS_VIEW = "regional_bottlenecks"


def _rounded_mean(col_name: str) -> Column:
    return rounded_ratio(F.sum(col_name), F.count(col_name))


def _status_count_columns() -> list[Column]:
    return [
        F.count("order_id").alias("total_orders"),
        F.count_if(shipments.is_delivered()).alias("delivered_orders"),
        F.count_if(shipments.is_within_promised_date()).alias("on_time_orders"),
        F.count_if(shipments.is_past_promised_date()).alias("late_orders"),
    ]


def _sort_and_add_row_number(report: DataFrame, *sort_cols: Column) -> DataFrame:
    """Sort an aggregated report (one row per lane or month) and add a row number."""
    position = F.row_number().over(Window.orderBy(*sort_cols)).cast("long")
    return report.select(position.alias("position"), "*").orderBy("position")


def status_counts(fact: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count total, delivered, on-time and late orders per group."""
    return fact.groupBy(*group_cols).agg(*_status_count_columns())


def carrier_scorecard(fact: DataFrame, carriers: DataFrame) -> DataFrame:
    """Compute order counts, on-time percentage, lead times and margin per carrier name.

    The percentage can exceed 100: an order that arrived on time and was later returned counts as
    on time but not as delivered.
    """
    totals = (
        join_carrier(fact, carriers)
        .groupBy("carrier_name")
        .agg(
            *_status_count_columns(),
            _rounded_mean("actual_days").alias("avg_actual_days"),
            _rounded_mean("promised_days").alias("avg_promised_days"),
            money_sum("margin").alias("total_margin"),
        )
    )
    return totals.select(
        "carrier_name",
        "total_orders",
        "delivered_orders",
        "on_time_orders",
        "late_orders",
        rounded_ratio(F.col("on_time_orders") * 100, "delivered_orders").alias(
            "otdr_pct"
        ),
        "avg_actual_days",
        "avg_promised_days",
        "total_margin",
    )


def regional_bottlenecks(fact: DataFrame, carriers: DataFrame) -> DataFrame:
    """Compute volume, lead time, late rate and freight per region and carrier name, worst first.

    The late rate is a percentage of all orders, so it is not the complement of the on-time rate.
    """
    late_pct = rounded_ratio(
        F.count_if(shipments.is_past_promised_date()) * 100, F.count("order_id")
    )
    lanes = (
        join_carrier(fact, carriers)
        .groupBy("dest_region", "carrier_name")
        .agg(
            F.count("order_id").alias("order_volume"),
            _rounded_mean("actual_days").alias("avg_lead_days"),
            late_pct.alias("late_rate_pct"),
            money_sum("shipping_cost").alias("total_shipping_cost"),
        )
    )
    return rank_lanes_by_late_rate(lanes)


def rank_lanes_by_late_rate(lanes: DataFrame) -> DataFrame:
    """Rank lanes by descending late rate, with nulls first because they need investigation."""
    return _sort_and_add_row_number(
        lanes,
        F.desc_nulls_first("late_rate_pct"),
        F.asc_nulls_last("dest_region"),
        F.asc_nulls_last("carrier_name"),
    )


def monthly_summary(fact: DataFrame) -> DataFrame:
    """Aggregate sales, margin and order count for each month that has orders."""
    return fact.groupBy(
        F.year("order_date").alias("year"), F.month("order_date").alias("month")
    ).agg(
        money_sum("sales_amount").alias("sales"),
        money_sum("margin").alias("margin"),
        F.count("order_id").alias("order_count"),
    )


def monthly_yoy_lag(fact: DataFrame) -> DataFrame:
    """Compute year-over-year monthly sales growth using a 12-row lag, latest month first.

    A month without orders has no row, which shifts the comparison. The ``sales_yoy`` measure
    aligns by calendar date instead.
    """
    prior_sales = F.col("prior_year_sales")
    lagged = monthly_summary(fact).withColumn(
        "prior_year_sales", F.lag("sales", 12).over(Window.orderBy("year", "month"))
    )
    growth_pct = rounded_ratio((F.col("sales") - prior_sales) * 100, prior_sales)
    return rank_months_by_recency(
        lagged.select(
            "year", "month", "sales", prior_sales, growth_pct.alias("yoy_pct"), "margin"
        )
    )


def rank_months_by_recency(monthly_df: DataFrame) -> DataFrame:
    """Sort and number monthly rows, latest first."""
    return _sort_and_add_row_number(monthly_df, F.desc("year"), F.desc("month"))


VIEWS = {SCORECARD_VIEW: carrier_scorecard, BOTTLENECKS_VIEW: regional_bottlenecks}


def register_views(star: Star, view_names: Sequence[str] = tuple(VIEWS)) -> None:
    """Create or replace the KPI temp views over ``star`` so they can be queried with SQL."""
    for view_name in view_names:
        VIEWS[view_name](star.fact, star.carriers).createOrReplaceTempView(view_name)


def run_carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the view of volume, on-time rate, lead times and margin per carrier."""
    register_views(read_star(spark, data_dir), [SCORECARD_VIEW])
    return spark.table(SCORECARD_VIEW)


def run_regional_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the view of region and carrier pairs ranked by late rate."""
    register_views(read_star(spark, data_dir), [BOTTLENECKS_VIEW])
    return spark.table(BOTTLENECKS_VIEW)


def run_status_counts(
    spark: SparkSession, data_dir: str, by: Sequence[str] = ("carrier_id", "status")
) -> DataFrame:
    """Count on-time and late orders per carrier and status, exposing status and date mismatches."""
    return status_counts(read_orders(spark, data_dir), by)


def run_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales, margin and order count per month."""
    return monthly_summary(read_orders(spark, data_dir))


def run_monthly_yoy_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly sales and margin, with year-over-year growth based on a 12-row lag."""
    return monthly_yoy_lag(read_orders(spark, data_dir))
