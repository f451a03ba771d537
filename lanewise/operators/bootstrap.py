"""Single-pass bootstrap confidence intervals for ratios of sums.

The Poisson bootstrap gives each row an independent Poisson(1) weight in each resample, so no
task needs to see a whole group. The weights are seeded by a hash of the row's key, which keeps
the resamples deterministic across reruns and task retries.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.arithmetic import ratio

# Resample 0 gives every row a weight of 1, so the observed ratio is computed in the same pass.
_OBSERVED_SAMPLE_INDEX = 0


def bootstrap_ratio(
    df: DataFrame,
    by: str,
    key: str,
    numerator: str,
    denominator: str,
    resamples: int = 400,
    confidence_level: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Return each group's ``rows`` count, ``ratio`` of sums and ``low``/``high`` confidence bounds.

    ``key`` identifies a row. Amounts are summed as whole cents, so the sums are exact in any order.
    """
    prepared_df = df.select(
        F.col(by).alias("group"),
        F.xxhash64(F.lit(seed), key).alias("draw"),
        (F.col(numerator) * 100).cast("double").alias("above"),
        (F.col(denominator) * 100).cast("double").alias("below"),
    )
    group_type = df.schema[by].dataType.simpleString()
    partial_sums = prepared_df.mapInPandas(
        partial(_compute_resampled_sums, resamples),
        f"group {group_type}, resample long, rows long, above double, below double",
    )
    numerator_sum, denominator_sum = (
        F.sum(F.col(name).cast("decimal(38,0)")) for name in ("above", "below")
    )
    ratios = partial_sums.groupBy("group", "resample").agg(
        F.sum("rows").alias("rows"),
        ratio(numerator_sum, denominator_sum).alias("ratio"),
    )
    is_observed = F.col("resample") == _OBSERVED_SAMPLE_INDEX
    resampled_ratio = F.when(~is_observed, F.col("ratio"))
    tail_prob = (1 - confidence_level) / 2
    return ratios.groupBy(F.col("group").alias(by)).agg(
        F.max("rows").alias("rows"),
        F.max(F.when(is_observed, F.col("ratio"))).alias("ratio"),
        F.percentile(resampled_ratio, tail_prob).alias("low"),
        F.percentile(resampled_ratio, 1 - tail_prob).alias("high"),
    )


def _compute_resampled_sums(
    resamples: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    poisson_cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    inverse_cdf = np.searchsorted(
        poisson_cdf, (np.arange(2**16) + 0.5) / 2**16
    ).astype("float64")
    for batch in batches:
        for _, group_pdf in batch.groupby("group", dropna=False, sort=False):
            weights = inverse_cdf[
                _uniform_draws(group_pdf["draw"].to_numpy(), resamples + 1)
            ]
            weights[:, _OBSERVED_SAMPLE_INDEX] = 1
            numerator_sums, denominator_sums = (
                group_pdf[["above", "below"]].to_numpy().T @ weights
            )
            yield pd.DataFrame(
                {
                    "group": group_pdf["group"].iloc[0],
                    "resample": np.arange(resamples + 1),
                    "rows": len(group_pdf),
                    "above": numerator_sums,
                    "below": denominator_sums,
                }
            )


def _uniform_draws(seeds: np.ndarray, count: int) -> np.ndarray:
    """Generate ``count`` uniform 16-bit integers per seed using SplitMix64."""
    steps = np.arange(1, math.ceil(count / 4) + 1, dtype="uint64")
    bits = seeds.astype("uint64")[:, None] + steps * np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (bits ^ (bits >> np.uint64(31))).view("uint16")[:, :count]
