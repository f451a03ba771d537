"""Change-point detection for daily rates using binary segmentation.

The input has one row per group and ``day``, with ``trials`` and ``events`` counts. The size of
each group in a task is therefore bounded by the number of days.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.arithmetic import ratio

_RESULT_COLUMN_TYPES = {
    "change_date": "date",
    "earliest_date": "date",
    "latest_date": "date",
    "trials_before": "long",
    "trials_after": "long",
    "rate_before": "double",
    "rate_after": "double",
    "evidence": "double",
}
# Dates whose likelihood-ratio statistic is within this value of the best form a 95% confidence set
# (Siegmund, "Confidence Sets in Change-Point Problems", 1988).
_CONFIDENCE_CRITICAL_VALUE = 7.35


class ShiftCriteria(NamedTuple):
    """Thresholds for accepting a change point.

    Both segments must span at least ``min_days``, and their rates must differ by at least
    ``min_shift``. The likelihood-ratio statistic must be at least ``min_evidence``.
    """

    min_days: int
    min_shift: float
    min_evidence: float


def with_dispersion(daily_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each group's ``dispersion``: the ratio of observed to binomial variance, at least 1.

    Delays are correlated (orders share a lorry), so at high volume noise would look significant.
    The variance is estimated from day-to-day differences, which a level shift barely affects.
    """
    group_window = Window.partitionBy(*by)
    day_window = group_window.orderBy("day")
    rate = F.col("events") / F.col("trials")
    trials = F.col("trials")
    scaled_sq_diff = (rate - F.lag(rate).over(day_window)) ** 2 / (
        1 / trials + 1 / F.lag(trials).over(day_window)
    )
    pooled_rate = F.sum("events").over(group_window) / F.sum(trials).over(group_window)
    dispersion = ratio(
        F.avg(scaled_sq_diff).over(group_window), pooled_rate * (1 - pooled_rate)
    )
    return daily_df.withColumn("dispersion", F.greatest(dispersion, F.lit(1.0)))


def detect_rate_shifts(
    daily_df: DataFrame, by: Sequence[str], criteria: ShiftCriteria
) -> DataFrame:
    """Detect change points in each group's rate, given the output of :func:`with_dispersion`.

    Each row includes a confidence interval for the date, and the trials and rate on either side.
    """

    def detect_group_shifts(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        shifts = _DailySeries(rows.sort_values("day"), criteria).shifts()
        return pd.DataFrame(
            [dict(zip(by, key)) | row for row in shifts],
            columns=[*by, *_RESULT_COLUMN_TYPES],
        )

    result_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in _RESULT_COLUMN_TYPES.items()
    )
    schema = f"{daily_df.select(*by).schema.toDDL()}, {result_ddl}"
    return daily_df.groupBy(*by).applyInPandas(detect_group_shifts, schema)


class _DailySeries:
    """Daily time series for one group. Segments are half-open index ranges ``[start, end)``."""

    def __init__(self, rows: pd.DataFrame, criteria: ShiftCriteria):
        self._criteria = criteria
        self._dispersion = rows["dispersion"].max()
        self._days = rows["day"].to_numpy("datetime64[D]")
        self._trials = np.concatenate([[0], rows["trials"].cumsum()])
        self._events = np.concatenate([[0], rows["events"].cumsum()])

    def shifts(self) -> list[dict]:
        """Return the change points that still meet the criteria in the final segmentation."""
        boundaries = [0, *self._cuts(0, len(self._days)), len(self._days)]
        segment_pairs = zip(boundaries, boundaries[1:], boundaries[2:])
        return [
            self._describe(*bounds)
            for bounds in segment_pairs
            if self._qualifies(*bounds)
        ]

    def _cuts(self, start: int, end: int) -> list[int]:
        """Recursively split a segment at the qualifying index with the highest test statistic."""
        candidates = np.arange(start + 1, end)
        candidates = candidates[self._qualifies(start, candidates, end)]
        if not candidates.size:
            return []
        best_split = candidates[
            self._compare(start, candidates, end)["evidence"].argmax()
        ]
        return [
            *self._cuts(start, best_split),
            best_split,
            *self._cuts(best_split, end),
        ]

    def _describe(self, start: int, split: int, end: int) -> dict:
        stats = self._compare(start, split, end)
        candidates = np.arange(start + 1, end)
        evidence_gap = (
            stats["evidence"] - self._compare(start, candidates, end)["evidence"]
        )
        confidence_set = candidates[evidence_gap <= _CONFIDENCE_CRITICAL_VALUE]
        return stats | {
            "change_date": self._days[split].item(),
            "earliest_date": (self._days[confidence_set[0] - 1] + 1).item(),
            "latest_date": self._days[confidence_set[-1]].item(),
        }

    def _qualifies(self, start, split, end) -> np.ndarray:
        stats = self._compare(start, split, end)
        span_before = self._days[split - 1] - self._days[start]
        span_after = self._days[end - 1] - self._days[split]
        return (
            (
                np.minimum(span_before, span_after).astype(int) + 1
                >= self._criteria.min_days
            )
            & (
                np.abs(stats["rate_after"] - stats["rate_before"])
                >= self._criteria.min_shift
            )
            & (stats["evidence"] >= self._criteria.min_evidence)
        )

    def _compare(self, start, split, end) -> dict[str, np.ndarray]:
        """Return trials and rates on both sides of each split, and the likelihood-ratio statistic."""
        trials_before, rate_before, loglik_before = self._fit(start, split)
        trials_after, rate_after, loglik_after = self._fit(split, end)
        _, _, loglik_pooled = self._fit(start, end)
        return {
            "trials_before": trials_before,
            "trials_after": trials_after,
            "rate_before": rate_before,
            "rate_after": rate_after,
            "evidence": 2
            * (loglik_before + loglik_after - loglik_pooled)
            / self._dispersion,
        }

    def _fit(self, start, end) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a segment's trial count, its rate, and its log-likelihood under that rate."""
        trials = self._trials[end] - self._trials[start]
        events = self._events[end] - self._events[start]
        rate = events / trials
        clipped_rate = np.clip(rate, 1e-15, 1 - 1e-15)
        return (
            trials,
            rate,
            events * np.log(clipped_rate) + (trials - events) * np.log1p(-clipped_rate),
        )
