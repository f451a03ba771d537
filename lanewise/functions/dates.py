"""Date parsing and calendar period arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.domain import DateRange
from lanewise.functions.arithmetic import as_column

# Stricter than Spark's cast, which also accepts "2024-1-5", padding, timestamps and year zero.
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

MONTHS_PER_PERIOD = {"month": 1, "quarter": 3, "year": 12}
GRAINS = ("day", *MONTHS_PER_PERIOD)


def parse_date(text: Column | str, strict: bool = False) -> Column:
    """Parse ``text`` as a date in exactly the ``yyyy-MM-dd`` format.

    Other formats and invalid dates return null, or fail the job if ``strict`` is set.
    """
    text = as_column(text)
    parsed = F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))
    if not strict:
        return parsed
    parse_error = F.raise_error(F.concat(F.lit("Not a yyyy-MM-dd date: "), text))
    return F.coalesce(parsed, F.when(text.isNotNull(), parse_error))


def in_date_range(date_col: Column | str, date_range: DateRange) -> Column:
    """Check whether ``date_col`` is within ``date_range``, inclusive."""
    return as_column(date_col).between(F.lit(date_range.first), F.lit(date_range.last))


def iso_weekday(date_col: Column | str) -> Column:
    """Return the ISO day of the week, from 1 for Monday to 7 for Sunday."""
    return F.weekday(date_col) + 1


def month_index(date_col: Column | str) -> Column:
    """Return a sequential index that increases by one each calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def period_start(date_col: Column | str, grain: str) -> Column:
    """Truncate ``date_col`` to the start of its day, month, quarter or year."""
    if grain not in GRAINS:
        raise ValueError(f"Unknown grain {grain!r}; choose from {', '.join(GRAINS)}")
    return as_column(date_col) if grain == "day" else F.trunc(date_col, grain)


def period_starts(start_date: Column, end_date: Column, grain: str) -> Column:
    """Return an array of period start dates, beginning at ``start_date``, through ``end_date``."""
    if grain == "day":
        return F.sequence(start_date, end_date)
    return F.sequence(
        start_date, end_date, F.make_ym_interval(months=F.lit(MONTHS_PER_PERIOD[grain]))
    )
