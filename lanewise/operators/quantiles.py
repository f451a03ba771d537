"""Exact quantiles from histograms.

Spark's exact percentile holds all of a group's values in one task's memory. Counting first leaves
one row per distinct value, and a quantile is the first value whose cumulative share reaches it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.operators.ordered import with_running_aggregates
from lanewise.operators.relational import null_safe_join
from lanewise.sources.scratch import keeps_only_result, materialize

_CUMULATIVE_SHARE_COL = "cumulative_share"


def add_cumulative_share(
    histogram: DataFrame, by: Sequence[str], value: str, weight: str
) -> DataFrame:
    """Add cumulative shares for :func:`quantile` to a low-cardinality histogram, e.g. of days."""
    group_window = Window.partitionBy(*by)
    cumulative_weight = F.sum(weight).over(group_window.orderBy(value))
    return histogram.withColumn(
        _CUMULATIVE_SHARE_COL, cumulative_weight / F.sum(weight).over(group_window)
    )


def quantile(value: str, share: float) -> Column:
    """Return an aggregate for the smallest value whose cumulative share is at least ``share``."""
    return F.min(F.when(F.col(_CUMULATIVE_SHARE_COL) >= share, F.col(value)))


def exact_quantiles(
    df: DataFrame, by: Sequence[str], value: str, **shares: float
) -> DataFrame:
    """Return each group's ``count`` and named quantiles, for values of any cardinality."""
    histogram = df.dropna(subset=value).groupBy(*by, value).count()
    return histogram_quantiles(histogram, by, value, **shares)


@keeps_only_result
def histogram_quantiles(
    histogram: DataFrame, by: Sequence[str], value: str, **shares: float
) -> DataFrame:
    """Compute :func:`exact_quantiles` from a histogram with a ``count`` per group and value."""
    histogram = materialize(histogram)
    group_sizes_df = materialize(
        histogram.groupBy(*by).agg(F.sum("count").alias("group_size"))
    )
    cumulative_df = with_running_aggregates(
        histogram, by, [value], up_to_here=(F.sum, "count")
    )
    return (
        null_safe_join(cumulative_df, group_sizes_df, by)
        .withColumn(_CUMULATIVE_SHARE_COL, F.col("up_to_here") / F.col("group_size"))
        .groupBy(*by)
        .agg(
            F.sum("count").alias("count"),
            *[quantile(value, share).alias(name) for name, share in shares.items()],
        )
    )
