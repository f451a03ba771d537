"""Lookback measures over arbitrary sets of days.

Calendar filters, calendar groupings, a period and a grain together define a set of days for each
report cell. A lookback replaces that set with the same days of the prior year, or with the year to
date as of its last day, while all other filters still apply.

The sets are derived from the calendar alone. Days that contribute to the same cells form one
*segment*, so orders are aggregated once, at the coarsest grain the request allows, and only those
totals are joined to the cells.
"""

import json
from calendar import isleap
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.domain import DateRange
from lanewise.functions.measures import Totals

CELL = "_cell"
REACH = "_reach"
STRETCH = "_stretch"
# ID of a placeholder segment that has no days and maps to every cell, so each cell gets a row.
ALL_CELLS_ID = -1
_ONE_DAY = timedelta(days=1)

# None represents all days outside the calendar.
Days = frozenset[date | None]
DayTransforms = tuple[Callable[[Days], Days], ...]


def a_year_earlier(days: Days) -> Days:
    """Shift ``days`` back one year, including a leap day if the days on both sides of it are."""
    shifted_days = set()
    for day in days:
        if day.year == date.min.year:
            continue
        is_february_end = day.month == 2 and day.day >= 28
        shifted_days.add(
            day.replace(year=day.year - 1, day=28 if is_february_end else day.day)
        )
        if (
            is_february_end
            and isleap(day.year - 1)
            and days & {day - _ONE_DAY, day + _ONE_DAY}
        ):
            shifted_days.add(date(day.year - 1, 2, 29))
    return frozenset(shifted_days)


def since_new_year(days: Days) -> Days:
    """Return all days from 1 January through the latest of ``days``."""
    last = max(days, default=None)
    return frozenset(
        last - timedelta(n) for n in range(last.timetuple().tm_yday if last else 0)
    )


class CellTotals(Totals):
    """Cell totals aggregated from segments. Each lookback used is recorded in ``lookbacks``."""

    def __init__(self, lookbacks: list[DayTransforms], lookback: DayTransforms = ()):
        super().__init__(self._aggregate)
        self._reaches = lookbacks
        self._reach = lookback

    def last_year(self) -> Totals:
        """Return totals for the same days of the prior year."""
        return CellTotals(self._reaches, (*self._reach, a_year_earlier))

    def year_to_date(self) -> Totals:
        """Return totals from 1 January through the cell's last day."""
        return CellTotals(self._reaches, (*self._reach, since_new_year))

    def _aggregate(self, name: str) -> Column:
        if self._reach not in self._reaches:
            self._reaches.append(self._reach)
        return F.sum(
            F.when(F.col(REACH) == self._reaches.index(self._reach), F.col(name))
        )


class Stretches:
    """Groups days into segments by the ``cells`` and ``lookbacks`` they contribute to."""

    def __init__(
        self, cells: Sequence[Days], lookbacks: Sequence[DayTransforms], span: DateRange
    ):
        targets_by_day = defaultdict(list)
        for cell_id, cell_days in enumerate(cells):
            for lookback_id, lookback in enumerate(lookbacks):
                days = cell_days
                for transform in lookback:
                    days = frozenset(
                        d
                        for d in transform(days - {None})
                        if span.first <= d <= span.last
                    )
                for day in days:
                    targets_by_day[day].append((cell_id, lookback_id))
        segment_ids = {}
        self.of_day = {
            day: segment_ids.setdefault(tuple(targets), len(segment_ids))
            for day, targets in targets_by_day.items()
        }
        self._links = [
            (segment_id, *target)
            for targets, segment_id in segment_ids.items()
            for target in targets
        ]
        self._links += [
            (ALL_CELLS_ID, cell_id, None)
            for cell_id, days in enumerate(cells)
            if any(days)
        ]

    def links(self) -> pa.Table:
        """Return a bridge table with one row per linked segment, cell and lookback."""
        columns = [
            pa.array([link[i] for link in self._links], pa.int32()) for i in range(3)
        ]
        return pa.table(columns, [STRETCH, CELL, REACH])


def lookup_day_id(
    ids_by_day: Mapping[date | None, int],
    span: DateRange,
    fallback_condition: Column | None = None,
) -> Column:
    """Look up each order's date in ``ids_by_day``.

    Orders outside ``span`` get the ID for ``None``, subject to ``fallback_condition`` if given.
    """
    days = [span.first + timedelta(n) for n in range((span.last - span.first).days + 1)]
    lookup_array = F.from_json(
        F.lit(json.dumps([ids_by_day.get(day) for day in days])), "array<int>"
    )
    offset = F.datediff("order_date", F.lit(span.first))
    return F.when(offset.between(0, len(days) - 1), F.get(lookup_array, offset)).when(
        F.lit(True) if fallback_condition is None else fallback_condition,
        F.lit(ids_by_day.get(None)),
    )
