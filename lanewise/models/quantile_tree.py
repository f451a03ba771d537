"""Quantile regression over a fixed hierarchy of categorical features.

The model stores the label's quantile for each prefix of the feature list: globally, per value of
the first feature, per combination of the first two, and so on. Predictions use the most specific
group with enough examples, so an unseen value falls back to its parent group. The model is a
human-readable table computed from exact counts, and becomes more granular as the data grows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.operators.quantiles import histogram_quantiles
from lanewise.operators.relational import null_safe_join
from lanewise.sources import schemas
from lanewise.sources.tables import StoredTable


def _model_table(df: DataFrame, features: Sequence[str], path: str) -> StoredTable:
    feature_types = schemas.column_types(df.select(*features).schema)
    schema = schemas.build_schema(
        depth=schemas.INT,
        **feature_types,
        examples=schemas.LONG,
        estimate=schemas.DOUBLE,
    )
    return StoredTable(df.sparkSession, path, schema)


def train_quantile_tree(
    train_df: DataFrame,
    features: Sequence[str],
    label: Column,
    quantile: float,
    min_examples: int,
    path: str,
) -> None:
    """Compute the exact ``quantile`` of ``label`` per group and save the model to ``path``."""
    leaf_counts = train_df.groupBy(
        *features, label.cast("double").alias("outcome")
    ).count()
    grouping_sets = [
        [*features[:depth], "outcome"] for depth in range(len(features) + 1)
    ]
    histograms = leaf_counts.groupingSets(grouping_sets, *features, "outcome").agg(
        (len(features) - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("count").alias("count"),
    )
    model = (
        histogram_quantiles(
            histograms, ["depth", *features], "outcome", estimate=quantile
        )
        .withColumnRenamed("count", "examples")
        .where((F.col("examples") >= min_examples) | (F.col("depth") == 0))
    )
    _model_table(train_df, features, path).replace(model)


def predict_quantile(df: DataFrame, features: Sequence[str], path: str) -> DataFrame:
    """Add the saved model's ``estimate``, which is null only if the training set was empty."""
    model = _model_table(df, features, path).read()
    estimate = model.where(F.col("depth") == 0).select("estimate").scalar()
    joined_df = df
    for depth in range(1, len(features) + 1):
        join_keys = features[:depth]
        col_name = f"_estimate_{depth}"
        level_df = model.where(F.col("depth") == depth).select(
            *join_keys, F.col("estimate").alias(col_name)
        )
        joined_df = null_safe_join(joined_df, level_df, join_keys, "left")
        estimate = F.coalesce(col_name, estimate)
    return joined_df.select(*df.columns, estimate.alias("estimate"))
