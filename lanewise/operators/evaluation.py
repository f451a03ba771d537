"""Evaluate star schema measures for any grouping, filter and period in one fact table scan."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.domain import DateRange
from lanewise.functions.arithmetic import as_column
from lanewise.functions.dates import period_start, in_date_range
from lanewise.functions.measures import (
    MEASURES,
    ORDER_TOTALS,
    ROLLUP_TOTALS,
    Measure,
    Totals,
)
from lanewise.operators import day_sets
from lanewise.operators.day_sets import CELL, STRETCH
from lanewise.operators.periods import PERIOD_COL, SeriesTotals, fill_missing_periods
from lanewise.operators.relational import null_safe_join
from lanewise.operators.star import Star, join_star, filter_by_order_date
from lanewise.sources import schemas

Measures = Iterable[str | Measure] | Mapping[str, str | Measure | Column]
Grouping = Sequence[str] | Mapping[str, str | Column]
Slicers = Mapping[str, Any | Callable[[Column], Column]]


def evaluate_measures(
    star: Star,
    measures: Measures,
    by: Grouping = (),
    where: Slicers | None = None,
    period: DateRange | None = None,
    grain: str | None = None,
) -> DataFrame:
    """Return one row of measures per group, or a single row if ``by`` is empty.

    ``measures`` lists measure functions or their names, or maps output names to them or to any
    aggregate over fact columns. ``by`` lists fact or dimension columns, or maps output names to
    such columns or to expressions over the fact table. ``where`` maps columns to a value, a list
    of values (``None`` is allowed in both) or a function that builds a predicate from the column.
    ``period`` filters to exactly its days. With a ``grain``, each group has a row for every day,
    month, quarter or year that contains a selected day, identified by ``period_start``.

    A lookback measure starts from the days of its row and is not truncated by the period or by
    calendar filters and groupings. A group is included if it has orders on a day that any measure
    reads. Orders outside the calendar dimension are grouped under null calendar columns and a null
    ``period_start``, and are excluded from lookbacks as both source and target.
    """
    resolved = _resolve_measures(measures)
    lookbacks = [()]
    measure_fns = {
        name: value for name, value in resolved.items() if not isinstance(value, Column)
    }
    measure_cols = _to_measure_columns(measure_fns, day_sets.CellTotals(lookbacks))
    if lookbacks == [()] and not grain:
        orders, keys = _apply_slicers(star, by, where, period)
        return orders.groupBy(*keys).agg(*_to_measure_columns(resolved, ORDER_TOTALS))

    spark = star.fact.sparkSession
    calendar_by, other_by = _split_calendar_grouping(by)
    calendar_slicers = {
        n: slicer for n, slicer in (where or {}).items() if n in schemas.CALENDAR.names
    }
    order_slicers = {
        n: slicer for n, slicer in (where or {}).items() if n not in calendar_slicers
    }
    labels, cells = _build_calendar_cells(
        star, calendar_by, calendar_slicers, period, grain
    )
    segments = day_sets.Stretches(cells, lookbacks, star.span)
    orders, keys = _apply_slicers(
        star, other_by, order_slicers, _get_scan_range(segments, period)
    )
    in_period = in_date_range("order_date", period) if period else None

    def aggregate_by_day_id(
        id_col: str, ids_by_day: Mapping, aggregates: Sequence[Column]
    ) -> DataFrame:
        tagged_df = orders.withColumn(
            id_col, day_sets.lookup_day_id(ids_by_day, star.span, in_period)
        )
        return tagged_df.groupBy(*keys, id_col).agg(*aggregates).dropna(subset=id_col)

    # The optimizer prunes totals that no requested measure uses, along with their input columns.
    totals_df = aggregate_by_day_id(STRETCH, segments.of_day, ORDER_TOTALS.columns())
    result_df = (
        (_add_all_cells_segment(totals_df, keys) if grain else totals_df)
        .join(spark.createDataFrame(segments.links()), STRETCH)
        .groupBy(*keys, *[CELL] * bool(labels.column_names))
        .agg(F.count("*"), *measure_cols)
    )
    if labels.column_names:
        labels = labels.append_column(CELL, pa.array(range(len(labels)), pa.int32()))
        result_df = result_df.join(spark.createDataFrame(labels), CELL)
    else:
        result_df = result_df.withColumn(CELL, F.lit(0))
    if custom_aggs := [
        value.alias(name) for name, value in resolved.items() if name not in measure_fns
    ]:
        cell_ids_by_day = {
            day: cell_id for cell_id, days in enumerate(cells) for day in days
        }
        result_df = null_safe_join(
            result_df,
            aggregate_by_day_id(CELL, cell_ids_by_day, custom_aggs),
            [*keys, CELL],
            "left",
        )
    return result_df.select(*by, *[PERIOD_COL] * bool(grain), *resolved)


def evaluate_over_time(
    star: Star, measures: Measures, grain: str, by: Grouping = ()
) -> DataFrame:
    """Return measures for each group and each whole day, month, quarter or year of the calendar.

    Intended for recurring reports with many groups: lookbacks use window functions over the time
    series, and orders outside the calendar are excluded. To filter, or to group by calendar
    columns, call :func:`evaluate_measures` with a grain.
    """
    if set(_get_grouping_attributes(by)) & set(schemas.CALENDAR.names):
        raise ValueError(
            "To group a series by calendar columns, give evaluate_measures a grain"
        )
    orders, keys = _apply_slicers(star, by, None, star.span)
    resolved = _resolve_measures(measures)
    custom_aggs = [
        value.alias(name)
        for name, value in resolved.items()
        if isinstance(value, Column)
    ]

    period_key = period_start("order_date", grain).alias(PERIOD_COL)
    totals_df = orders.groupBy(*keys, period_key).agg(
        *ORDER_TOTALS.columns(), *custom_aggs
    )
    series_measures = {
        name: F.col(name) if isinstance(value, Column) else value
        for name, value in resolved.items()
    }
    return fill_missing_periods(totals_df, keys, grain, star.span).select(
        *keys,
        PERIOD_COL,
        *_to_measure_columns(series_measures, SeriesTotals(keys, grain)),
    )


def evaluate_subtotals(
    star: Star,
    measures: Iterable[str | Measure] | Mapping[str, str | Measure],
    by: Grouping,
    where: Slicers | None = None,
    period: DateRange | None = None,
    cube: bool = False,
    total_if_empty: bool = False,
) -> DataFrame:
    """Return measures for every prefix of ``by`` (a rollup), or for every subset if ``cube``.

    ``omitted_mask`` has a bit set for each column that a row aggregates over, with the first column
    as the highest bit. Orders are aggregated once at the finest grain, and only those totals are
    rolled up. Empty input yields no rows, or just the grand total if ``total_if_empty`` is set.
    """
    orders, keys = _apply_slicers(star, by, where, period)
    base_totals_df = orders.groupBy(*keys).agg(*ORDER_TOTALS.columns())
    if total_if_empty:
        # An all-null row affects no total; subgroups containing only that row are dropped below.
        base_totals_df = base_totals_df.unionByName(
            _single_row_df(base_totals_df), allowMissingColumns=True
        )
    grouping_sets = base_totals_df.cube(*keys) if cube else base_totals_df.rollup(*keys)
    mask = F.grouping_id().cast("int").alias("omitted_mask")
    resolved = _resolve_measures(measures)
    return (
        grouping_sets.agg(
            mask,
            F.count("order_count").alias("_groups"),
            *_to_measure_columns(resolved, ROLLUP_TOTALS),
        )
        .where((F.col("_groups") > 0) | (F.col("omitted_mask") == 2 ** len(keys) - 1))
        .select("omitted_mask", *keys, *resolved)
    )


def _resolve_measures(measures: Measures) -> dict[str, Measure | Column]:
    if not isinstance(measures, Mapping):
        measures = {
            item if isinstance(item, str) else item.__name__: item for item in measures
        }
    unknown = [m for m in measures.values() if isinstance(m, str) and m not in MEASURES]
    if unknown:
        raise ValueError(
            f"Unknown measure {', '.join(unknown)}; choose from {', '.join(MEASURES)}"
        )
    return {
        name: MEASURES[m] if isinstance(m, str) else m for name, m in measures.items()
    }


def _to_measure_columns(
    measures: Mapping[str, Measure | Column], totals: Totals
) -> list[Column]:
    return [
        (measure if isinstance(measure, Column) else measure(totals)).alias(name)
        for name, measure in measures.items()
    ]


def _get_grouping_attributes(by: Grouping) -> list[str]:
    """Return the star schema columns that a grouping references by name."""
    sources = by.values() if isinstance(by, Mapping) else by
    return [source for source in sources if isinstance(source, str)]


def _split_calendar_grouping(
    by: Grouping,
) -> tuple[dict[str, str], dict[str, str | Column]]:
    """Split a grouping into calendar columns and all other keys."""
    sources = by if isinstance(by, Mapping) else dict(zip(by, by))
    attributes = {
        name: source for name, source in sources.items() if isinstance(source, str)
    }
    calendar_by = {
        name: source
        for name, source in attributes.items()
        if source in schemas.CALENDAR.names
    }
    return calendar_by, {
        name: source for name, source in sources.items() if name not in calendar_by
    }


def _build_calendar_cells(
    star: Star,
    by: Mapping[str, str],
    where: Slicers,
    period: DateRange | None,
    grain: str | None,
) -> tuple[pa.Table, list[day_sets.Days]]:
    """Collect each cell's labels and days. The result is bounded by the size of the calendar."""
    # An all-null row represents days outside the calendar, as in a left join from the fact table.
    days_df = star.calendar.unionByName(
        _single_row_df(star.calendar), allowMissingColumns=True
    )
    if period:
        days_df = days_df.where(in_date_range("date", period) | F.col("date").isNull())
    for name, slicer in where.items():
        days_df = days_df.where(_slicer_predicate(F.col(name), slicer))
    label_cols = [F.col(source).alias(name) for name, source in by.items()]
    label_cols += [period_start("date", grain).alias(PERIOD_COL)] if grain else []
    days_table = days_df.select(F.col("date").alias("_day"), *label_cols).toArrow()
    cells = {}
    for index, (day, *label) in enumerate(zip(*days_table.to_pydict().values())):
        cells.setdefault(tuple(label), (index, set()))[1].add(day)
    first_indices = pa.array([index for index, _ in cells.values()], pa.int32())
    return days_table.take(first_indices).drop_columns("_day"), [
        frozenset(d) for _, d in cells.values()
    ]


def _get_scan_range(
    segments: day_sets.Stretches, period: DateRange | None
) -> DateRange | None:
    """Return a date range covering all relevant orders, so the scan can skip the rest."""
    if None in segments.of_day and not period:
        return None
    days = [*filter(None, segments.of_day), *(period or ())]
    return DateRange(min(days), max(days)) if days else None


def _add_all_cells_segment(totals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the placeholder segment to each group so that the group appears in every cell."""
    all_cells_id = F.lit(day_sets.ALL_CELLS_ID)
    if not keys:
        placeholder_df = _single_row_df(totals_df).withColumn(STRETCH, all_cells_id)
        return totals_df.unionByName(placeholder_df, allowMissingColumns=True)
    is_first = F.row_number().over(Window.partitionBy(*keys).orderBy(STRETCH)) == 1
    segment_ids = F.when(F.col("_first"), F.array(STRETCH, all_cells_id)).otherwise(
        F.array(STRETCH)
    )
    return totals_df.withColumn("_first", is_first).withColumn(
        STRETCH, F.explode(segment_ids)
    )


def _single_row_df(df: DataFrame) -> DataFrame:
    return df.sparkSession.range(1, numPartitions=1).select()


def _apply_slicers(
    star: Star, by: Grouping, where: Slicers | None, date_range: DateRange | None
) -> tuple[DataFrame, list[str]]:
    """Return the filtered orders with their grouping columns, and the names of those columns."""
    where = where or {}
    if date_range:
        star = star.with_fact(filter_by_order_date(star.fact, date_range))
    orders = join_star(star, [*_get_grouping_attributes(by), *where])
    for name, slicer in where.items():
        orders = orders.where(_slicer_predicate(F.col(name), slicer))
    if isinstance(by, Mapping):
        orders = orders.withColumns(
            {name: as_column(source) for name, source in by.items()}
        )
    return orders, list(by)


def _slicer_predicate(column: Column, slicer: Any) -> Column:
    if callable(slicer):
        return slicer(column)
    values = (
        list(slicer) if isinstance(slicer, (list, tuple, set, frozenset)) else [slicer]
    )
    is_in_list = column.isin([value for value in values if value is not None])
    return is_in_list | column.isNull() if None in values else is_in_list
