"""Division and rounding helpers that follow the reporting conventions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(38,2)"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def money_sum(amount: Column | str) -> Column:
    """Sum a monetary amount exactly; null if there are no non-null values."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with a zero of the same type."""
    return F.coalesce(value, F.lit(0))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide without rounding; null if an operand is null or the denominator is zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide without rounding; zero if the result is undefined, to match the dashboards."""
    return coalesce_zero(ratio(numerator, denominator))


def rounded_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two integers or decimals, rounding half away from zero to two decimal places.

    Floating-point division rounds ties such as 41/40 incorrectly, so rounding uses exact
    arithmetic and only the result is cast to double. Returns null if the denominator is zero.
    """
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    rounding_offset = F.when(numerator < 0, -F.abs(denominator)).otherwise(
        F.abs(denominator)
    )
    dividend = numerator * 200 + rounding_offset
    divisor = denominator * 2
    hundredths = F.try_divide(dividend - F.try_mod(dividend, divisor), divisor)
    return hundredths.cast("double") / 100
