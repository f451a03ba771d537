"""Binary classification using logistic regression on categorical features."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.sources import versions
from lanewise.sources.filesystem import mark_complete
from lanewise.sources.scratch import materialize

# Feature hashing bounds the model size, and gives null and unseen values no weight.
_NUM_HASHED_FEATURES = 2**14
# Precision of the prior on each weight. It regularises rare values and matters less as data grows.
_PRIOR_PRECISION = 8.0
_ROWS_PER_TASK = 250_000
_MAX_TASKS = 20_000


def repartition_deterministically(
    df: DataFrame, key: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition and sort by ``key``, deriving the number of partitions from ``row_count``.

    MLlib's aggregations and random sampling depend on partitioning and row order, and must not
    vary with the input's storage layout.
    """
    num_partitions = min(row_count // _ROWS_PER_TASK + 1, _MAX_TASKS)
    return df.repartition(num_partitions, *key).sortWithinPartitions(*key)


def train_classifier(
    examples: DataFrame, features: Sequence[str], label: str, path: str
) -> None:
    """Fit a model for the boolean column ``label`` and save it as a new version under ``path``.

    Identical examples are pre-aggregated, so the optimiser scans weighted rows instead of orders.
    """
    spark = examples.sparkSession
    counts = examples.groupBy(
        *features, F.col(label).cast("double").alias("label")
    ).count()
    # One all-null pseudo-example per class keeps the fit well-defined when a class is missing.
    pseudo_examples = spark.range(2, numPartitions=1).select(
        F.col("id").cast("double").alias("label"), F.lit(1).alias("count")
    )
    hasher = FeatureHasher(
        inputCols=list(features),
        categoricalCols=list(features),
        numFeatures=_NUM_HASHED_FEATURES,
        outputCol="features",
    )
    hashed = hasher.transform(
        counts.unionByName(pseudo_examples, allowMissingColumns=True)
    )
    train_df = materialize(
        hashed.withColumn("cell", F.xxhash64("features")).drop(*features)
    )
    row_count, example_count = train_df.agg(F.count("*"), F.sum("count")).first()

    estimator = LogisticRegression(
        family="binomial",
        weightCol="count",
        regParam=_PRIOR_PRECISION / example_count,
        standardization=False,
        tol=1e-4,
    )
    lr_model = estimator.fit(
        repartition_deterministically(train_df, ["cell", "label", "count"], row_count)
    )
    model = PipelineModel([hasher, lr_model])

    version_folder = versions.next_snapshot_folder(spark, path)
    model.save(version_folder)
    mark_complete(spark, version_folder)


def predict_probability(df: DataFrame, path: str, output_col: str) -> DataFrame:
    """Add ``output_col`` with the positive-class probability from the latest model at ``path``."""
    model = PipelineModel.load(versions.latest_version_folder(df.sparkSession, path))
    probability = vector_to_array("probability")[1]
    return model.transform(df).select(*df.columns, probability.alias(output_col))
