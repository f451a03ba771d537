"""Lead time distributions. Both reports are computed from histograms of duration in days."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.domain import LANE_KEYS, REPORTING_DATE
from lanewise.functions import shipments
from lanewise.operators.quantiles import quantile, add_cumulative_share
from lanewise.sources.warehouse import read_orders


def lead_time_percentiles(fact: DataFrame) -> DataFrame:
    """Compute the exact p50, p90, p99 and maximum delivery days per lane."""
    deliveries = fact.where(shipments.is_delivered()).dropna(subset="actual_days")
    histogram = deliveries.groupBy(*LANE_KEYS, "actual_days").count()
    return (
        add_cumulative_share(histogram, LANE_KEYS, "actual_days", "count")
        .groupBy(*LANE_KEYS)
        .agg(
            F.sum("count").alias("deliveries"),
            quantile("actual_days", 0.5).alias("p50_days"),
            quantile("actual_days", 0.9).alias("p90_days"),
            quantile("actual_days", 0.99).alias("p99_days"),
            F.max("actual_days").alias("max_days"),
        )
    )


def delivery_survival_curve(fact: DataFrame, as_of: date = REPORTING_DATE) -> DataFrame:
    """Compute each carrier's Kaplan-Meier curve of the share of orders undelivered after N days.

    Orders still open on ``as_of`` are right-censored at that date. Excluding them would bias the
    estimate in favor of the slowest carriers.
    """
    as_of_date = F.lit(as_of)
    observed_days = F.datediff(F.least("delivered_date", as_of_date), "order_date")
    durations = (
        fact.where(~shipments.is_cancelled() & (observed_days >= 0))
        .groupBy("carrier_id", observed_days.alias("days"))
        .agg(
            F.count("*").alias("orders"),
            F.count_if(F.col("delivered_date") <= as_of_date).alias("completed"),
        )
    )
    carrier_window = Window.partitionBy("carrier_id")
    conditional_survival = 1 - F.col("completed") / F.col("at_risk")
    return (
        durations.withColumn(
            "at_risk", F.sum("orders").over(carrier_window.orderBy(F.desc("days")))
        )
        .where(F.col("completed") > 0)
        .select(
            "carrier_id",
            "days",
            "at_risk",
            "completed",
            F.product(conditional_survival)
            .over(carrier_window.orderBy("days"))
            .alias("undelivered_share"),
        )
    )


def run_lead_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail delivery times per lane, as a basis for setting SLAs."""
    return lead_time_percentiles(read_orders(spark, data_dir))


def run_delivery_survival_curve(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Estimate the share of each carrier's orders still undelivered after N days."""
    return delivery_survival_curve(read_orders(spark, data_dir), as_of)
