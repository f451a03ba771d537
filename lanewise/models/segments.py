"""Behavioural customer segmentation using k-means."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.domain import REPORTING_DATE
from lanewise.functions import measures as m
from lanewise.functions.arithmetic import ratio
from lanewise.models.classifier import repartition_deterministically
from lanewise.sources.scratch import keeps_only_result, materialize
from lanewise.sources.warehouse import read_orders


def build_customer_profiles(fact: DataFrame, as_of: date = REPORTING_DATE) -> DataFrame:
    """Compute each customer's recency, frequency, monetary value and late-delivery rate."""
    return (
        fact.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(
            *m.build_measure_columns(m.total_orders, m.total_sales),
            F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
            ratio(m.late_orders(), m.total_orders()).alias("late_share"),
        )
    )


@keeps_only_result
def customer_clusters(
    fact: DataFrame, clusters: int = 6, as_of: date = REPORTING_DATE, seed: int = 0
) -> DataFrame:
    """Return customer profiles with their ``cluster``, numbered in descending order of spend.

    Orders and sales are log-transformed so that the largest accounts don't form their own
    clusters. All four features are standardised to give them equal weight.
    """
    profiles = materialize(build_customer_profiles(fact, as_of))
    feature_cols = [
        F.log("total_sales"),
        F.log("total_orders"),
        F.col("recency_days"),
        F.col("late_share"),
    ]
    stat_exprs = [
        F.struct(F.avg(c), F.stddev_pop(c), F.min(c) < F.max(c)) for c in feature_cols
    ]
    row_count, *feature_stats = profiles.agg(F.count("*"), *stat_exprs).first()
    if not row_count:
        return profiles.withColumn("cluster", F.lit(0))

    scaled_cols = [
        (feature - mean) / stddev if has_variance else F.lit(0.0)
        for feature, (mean, stddev, has_variance) in zip(feature_cols, feature_stats)
    ]
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*scaled_cols))
    )
    # The default block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(k=clusters, seed=seed, maxIter=100, tol=0.005, solver="row")
    model = kmeans.fit(
        repartition_deterministically(features_df, ["customer_id"], row_count)
    )

    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    ranks = F.lit(
        [sorted(centroids, reverse=True).index(centroid) for centroid in centroids]
    )
    cluster = ranks[F.col("prediction")].alias("cluster")
    return model.transform(features_df).select(*profiles.columns, cluster)


def run_customer_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 6, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Segment customers by recency, frequency, monetary value and late-delivery rate."""
    return customer_clusters(read_orders(spark, data_dir), clusters, as_of)
