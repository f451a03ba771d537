"""Freight cost imputation, so that orders with a missing shipping cost still get a margin."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.arithmetic import coalesce_zero
from lanewise.models import features
from lanewise.models.features import TRAINING_CUTOFF
from lanewise.models.quantile_tree import predict_quantile, train_quantile_tree
from lanewise.operators.star import Star, join_product
from lanewise.sources import schemas
from lanewise.sources.scratch import keeps_only_result, resolve_output_folder
from lanewise.sources.warehouse import read_star

_MIN_EXAMPLES = 5


@keeps_only_result
def impute_freight(
    star: Star, model_path: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return each order's estimated freight cost and its margin, imputing missing shipping costs.

    The estimate is the median freight cost of similar orders before ``cutoff``. Unlike the mean,
    it is robust to outliers such as free shipments and tenfold charges.
    """
    feature_cols = {
        "goods": features.goods(),
        # For unknown products, the sales amount is the only proxy for parcel size.
        "size": F.coalesce(
            features.unit_count_bucket(), features.log_bucket("sales_amount") + 1000
        ),
        "carrier": F.col("carrier_id"),
        "destination": F.col("dest_region"),
    }
    passthrough_cols = ["order_id", "sales_amount", "shipping_cost", "product_cost"]
    orders = join_product(star.fact, star.products)
    train_df, test_df = features.split_by_date(
        orders, feature_cols, passthrough_cols, cutoff
    )
    labeled_df = train_df.dropna(subset="shipping_cost")
    cost = F.greatest("shipping_cost", F.lit(0))
    train_quantile_tree(
        labeled_df, list(feature_cols), cost, 0.5, _MIN_EXAMPLES, model_path
    )

    estimated_cost = coalesce_zero(F.col("estimate").try_cast(schemas.MONEY))
    margin = (
        F.col("sales_amount")
        - F.col("product_cost")
        - F.coalesce("shipping_cost", estimated_cost)
    )
    return predict_quantile(
        train_df.unionByName(test_df), list(feature_cols), model_path
    ).select(
        "order_id",
        "shipping_cost",
        estimated_cost.alias("estimated_cost"),
        margin.alias("completed_margin"),
    )


def run_freight_cost_imputation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Impute missing freight costs so that those orders are included in the margin."""
    path = f"{resolve_output_folder(spark, output_dir)}/models/freight_cost"
    return impute_freight(read_star(spark, data_dir), path, cutoff)
