"""Repurchase model that predicts which customers will order again in the next quarter."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.domain import REPORTING_DATE, DateRange
from lanewise.functions import shipments
from lanewise.models.classifier import predict_probability, train_classifier
from lanewise.models.features import Features, clamp, log_bucket
from lanewise.operators.star import Star, join_customer
from lanewise.sources.scratch import (
    keeps_only_result,
    materialize,
    resolve_output_folder,
)
from lanewise.sources.warehouse import read_star

NEXT_QUARTER = DateRange(date(2026, 4, 1), REPORTING_DATE)


def build_customer_snapshots(fact: DataFrame, periods: list[DateRange]) -> DataFrame:
    """Aggregate each customer's history before each period and label whether they ordered in it."""
    bounds = [
        F.struct(F.lit(p.first).alias("first"), F.lit(p.last).alias("last"))
        for p in periods
    ]
    age_days = F.datediff("first", "order_date")
    is_past = age_days > 0
    # Count only late deliveries completed before the period starts, to avoid data leakage.
    was_late = (
        is_past & shipments.is_late() & (F.col("delivered_date") < F.col("first"))
    )
    return (
        fact.dropna(subset="customer_id")
        .select("*", F.inline(F.array(*bounds)))
        .groupBy("customer_id", "first")
        .agg(
            F.count_if(is_past).alias("past_orders"),
            F.count_if(age_days.between(1, 91)).alias("orders_last_quarter"),
            F.count_if(age_days.between(1, 364)).alias("orders_last_year"),
            F.min(F.when(is_past, age_days)).alias("days_since_last"),
            F.max(age_days).alias("days_since_first"),
            F.min(F.when(was_late, age_days)).alias("days_since_late"),
            F.max(~is_past & (F.col("order_date") <= F.col("last"))).alias(
                "ordered_again"
            ),
        )
        .where(F.col("past_orders") > 0)
    )


def _history_features() -> Features:
    return {
        "frequency": log_bucket("past_orders"),
        "quarter_frequency": log_bucket(F.col("orders_last_quarter") + 1, 2),
        "year_frequency": log_bucket(F.col("orders_last_year") + 1, 2),
        "recency": log_bucket(F.col("days_since_last") + 14, 2),
        "age": log_bucket(F.col("days_since_first") + 30),
        "last_order_late": F.col("days_since_late") == F.col("days_since_last"),
        "buyer": F.col("segment"),
        "tenure": clamp(F.col("tenure_years"), 0, 10),
    }


@keeps_only_result
def repurchase_chances(
    star: Star, model_path: str, period: DateRange = NEXT_QUARTER
) -> DataFrame:
    """Predict each customer's probability of ordering during ``period`` from their prior orders.

    The model is trained on the preceding period of equal length. Features are computed as of the
    start of that period, and the label is whether the customer ordered during it.
    """
    one_day = timedelta(days=1)
    train_period = DateRange(
        period.first - (period.last - period.first + one_day), period.first - one_day
    )
    feature_cols = _history_features()
    snapshots = materialize(
        join_customer(
            build_customer_snapshots(star.fact, [train_period, period]), star.customers
        )
        .withColumns(feature_cols)
        .select("customer_id", "first", "past_orders", "ordered_again", *feature_cols)
    )
    train_df, test_df = (
        snapshots.where(F.col("first") == p.first) for p in (train_period, period)
    )
    train_classifier(train_df, list(feature_cols), "ordered_again", model_path)
    return predict_probability(test_df, model_path, "repurchase_probability").select(
        "customer_id", "past_orders", "ordered_again", "repurchase_probability"
    )


def run_repurchase_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: DateRange = NEXT_QUARTER,
) -> DataFrame:
    """Train, save and apply the next-quarter repurchase classifier."""
    model_path = f"{resolve_output_folder(spark, output_dir)}/models/repurchase"
    return repurchase_chances(read_star(spark, data_dir), model_path, period)
