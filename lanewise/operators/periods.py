"""Gap-filled time series of calendar periods, and lookback totals over them.

The input is already aggregated per group and period, so a window partition holds
at most one row per calendar day, however many orders the group has.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lanewise.domain import DateRange
from lanewise.functions.dates import MONTHS_PER_PERIOD, period_start, period_starts
from lanewise.functions.measures import Totals

PERIOD_COL = "period_start"


def consecutive_run_id(by: Sequence[str], period_number: Column) -> Column:
    """Return an ID for each run of consecutive periods within a group (gaps and islands)."""
    return period_number - F.row_number().over(
        Window.partitionBy(*by).orderBy(period_number)
    )


def lookback_window(
    by: Sequence[str], date_col: str, max_days: int, min_days: int = 0
) -> WindowSpec:
    """Return a per-group window from ``max_days`` to ``min_days`` days before the current row."""
    return (
        Window.partitionBy(*by)
        .orderBy(F.unix_date(date_col))
        .rangeBetween(-max_days, -min_days)
    )


def fill_missing_periods(
    df: DataFrame,
    by: Sequence[str],
    grain: str,
    span: DateRange,
    period_col: str = PERIOD_COL,
) -> DataFrame:
    """Return a row per group for every period of ``span``, with null values for missing periods.

    ``df`` must have at most one row per group and period start, and none outside ``span``.
    """
    first = period_start(F.lit(span.first), grain)
    last = F.lit(span.last)
    if not by:
        all_periods = F.explode(period_starts(first, last, grain)).alias(period_col)
        spine_df = df.sparkSession.range(1, numPartitions=1).select(all_periods)
        return spine_df.join(df, period_col, "left")

    # Each row also generates the missing periods after it, and a group's first row those before it.
    period_window = Window.partitionBy(*by).orderBy(period_col)
    start = F.when(F.row_number().over(period_window) == 1, first).otherwise(
        F.col(period_col)
    )
    end = F.coalesce(F.date_sub(F.lead(period_col).over(period_window), 1), last)
    exploded_df = df.withColumns({"_start": start, "_end": end}).withColumn(
        "_period", F.explode(period_starts(F.col("_start"), F.col("_end"), grain))
    )
    is_original = F.col("_period") == F.col(period_col)
    value_cols = [name for name in df.columns if name not in (*by, period_col)]
    return exploded_df.select(
        *by,
        F.col("_period").alias(period_col),
        *[F.when(is_original, F.col(name)).alias(name) for name in value_cols],
    )


class SeriesTotals(Totals):
    """Totals over the output of :func:`fill_missing_periods`, with window-based lookbacks."""

    def __init__(
        self, by: Sequence[str], grain: str, get_total: Callable[[str], Column] = F.col
    ):
        super().__init__(get_total)
        self._by = by
        self._grain = grain

    def last_year(self) -> Totals:
        """Return totals for the same period of the prior year. 29 February maps to the 28th."""
        period_window = Window.partitionBy(*self._by).orderBy(PERIOD_COL)

        def lag_one_year(name: str) -> Column:
            value = self[name]
            if self._grain != "day":
                return F.lag(value, 12 // MONTHS_PER_PERIOD[self._grain]).over(
                    period_window
                )
            spans_leap_day = (
                F.datediff(PERIOD_COL, F.add_months(PERIOD_COL, -12)) == 366
            )
            return F.when(
                spans_leap_day, F.lag(value, 366).over(period_window)
            ).otherwise(F.lag(value, 365).over(period_window))

        return SeriesTotals(self._by, self._grain, lag_one_year)

    def year_to_date(self) -> Totals:
        """Return cumulative totals from 1 January through the current period."""
        ytd_window = (
            Window.partitionBy(*self._by, F.year(PERIOD_COL))
            .orderBy(PERIOD_COL)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return SeriesTotals(
            self._by, self._grain, lambda name: F.sum(self[name]).over(ytd_window)
        )
