"""Quantile models for transit time and recommended delivery promises."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.domain import ON_TIME_TARGET
from lanewise.functions import shipments
from lanewise.functions.dates import iso_weekday
from lanewise.models import features
from lanewise.models.features import TRAINING_CUTOFF
from lanewise.models.quantile_tree import predict_quantile, train_quantile_tree
from lanewise.operators.star import Star, join_star
from lanewise.sources.scratch import keeps_only_result, resolve_output_folder
from lanewise.sources.warehouse import read_star

# Minimum expected number of deliveries above a group's quantile for the estimate to be reliable.
_MIN_TAIL_EXAMPLES = 15


def _fit_predict_days_quantile(
    star: Star, quantile: float, model_path: str, cutoff: date
) -> DataFrame:
    """Train before ``cutoff`` and predict a ``quantile`` of transit ``days`` from that date on."""
    # Ordered from most to least important, which is the order in which the tree splits.
    feature_cols = {
        "service": F.col("sla_days"),
        "carrier": F.col("carrier_id"),
        "destination": F.col("dest_region"),
        "goods": features.goods(),
        "weekday": iso_weekday("order_date"),
    }
    deliveries = join_star(star, ["subcategory", "sla_days"]).where(
        shipments.is_delivered() & (F.col("actual_days") >= 0)
    )
    train_df, test_df = features.split_by_date(
        deliveries, feature_cols, ["order_id", "actual_days"], cutoff
    )
    min_examples = round(_MIN_TAIL_EXAMPLES / (1 - quantile))
    train_quantile_tree(
        train_df,
        list(feature_cols),
        F.col("actual_days"),
        quantile,
        min_examples,
        model_path,
    )
    # Fall back to the carrier's SLA when there is no training data.
    days = F.greatest(F.coalesce("estimate", "service"), F.lit(0.0))
    return predict_quantile(test_df, list(feature_cols), model_path).withColumn(
        "days", days
    )


@keeps_only_result
def transit_days(
    star: Star, model_path: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each delivery's transit days using the median, which minimises absolute error."""
    return _fit_predict_days_quantile(star, 0.5, model_path, cutoff).select(
        "order_id", "actual_days", F.col("days").alias("predicted_days")
    )


@keeps_only_result
def promise_days(
    star: Star,
    model_path: str,
    cutoff: date = TRAINING_CUTOFF,
    target: float = ON_TIME_TARGET,
) -> DataFrame:
    """Recommend the shortest promise similar deliveries met at the ``target`` rate (min. 1 day)."""
    recommended = F.greatest(F.col("days").cast("int"), F.lit(1))
    return _fit_predict_days_quantile(star, target, model_path, cutoff).select(
        "order_id", "actual_days", recommended.alias("recommended_days")
    )


def run_transit_days_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train, save and apply the transit time model."""
    path = f"{resolve_output_folder(spark, output_dir)}/models/transit_days"
    return transit_days(read_star(spark, data_dir), path, cutoff)


def run_promise_days_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train, save and apply a model of the shortest promise that meets the on-time target."""
    path = f"{resolve_output_folder(spark, output_dir)}/models/promise_days"
    return promise_days(read_star(spark, data_dir), path, cutoff)
