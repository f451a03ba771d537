"""Models that predict, at order time, the probability of late delivery or cancellation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions import shipments
from lanewise.models import features
from lanewise.models.classifier import predict_probability, train_classifier
from lanewise.models.features import TRAINING_CUTOFF
from lanewise.operators.star import Star, join_star
from lanewise.sources.scratch import keeps_only_result, resolve_output_folder
from lanewise.sources.warehouse import read_star


@keeps_only_result
def late_risk(star: Star, model_path: str, cutoff: date = TRAINING_CUTOFF) -> DataFrame:
    """Predict the late-delivery probability of each delivered order dated from ``cutoff`` on."""
    delay = shipments.delay_days()
    delivered_df = join_star(star, ["subcategory", "sla_days"]).where(
        shipments.is_delivered() & delay.isNotNull()
    )
    feature_cols = features.route_features()
    passthrough_cols = ["order_id", (delay > 0).alias("is_late")]
    train_df, test_df = features.split_by_date(
        delivered_df, feature_cols, passthrough_cols, cutoff
    )
    train_classifier(train_df, list(feature_cols), "is_late", model_path)
    scored_df = predict_probability(test_df, model_path, "late_probability")
    return scored_df.select("order_id", "is_late", "late_probability")


@keeps_only_result
def cancellation_risk(
    star: Star, model_path: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the cancellation probability and sales at risk of each order from ``cutoff`` on."""
    feature_cols = features.buyer_features() | {
        "goods": features.goods(),
        "wait": F.col("sla_days"),
    }
    orders = join_star(star, ["segment", "subcategory", "sla_days"])
    passthrough_cols = [
        "order_id",
        "sales_amount",
        shipments.is_cancelled().alias("is_cancelled"),
    ]
    train_df, test_df = features.split_by_date(
        orders, feature_cols, passthrough_cols, cutoff
    )
    train_classifier(train_df, list(feature_cols), "is_cancelled", model_path)
    return predict_probability(test_df, model_path, "cancel_probability").select(
        "order_id",
        "sales_amount",
        "is_cancelled",
        "cancel_probability",
        (F.col("cancel_probability") * F.col("sales_amount")).alias("sales_at_risk"),
    )


def run_late_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train, save and apply the late-delivery classifier."""
    model_path = f"{resolve_output_folder(spark, output_dir)}/models/late_risk"
    return late_risk(read_star(spark, data_dir), model_path, cutoff)


def run_cancellation_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train, save and apply the order cancellation classifier."""
    model_path = f"{resolve_output_folder(spark, output_dir)}/models/cancellation_risk"
    return cancellation_risk(read_star(spark, data_dir), model_path, cutoff)
