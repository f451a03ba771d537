"""Dashboard measures.

A measure is a function from :class:`Totals` to a column. Called without an argument, it
aggregates fact table rows::

    fact.groupBy("carrier_id").agg(otdr(), margin_rate())

Each measure is a formula over sums and counts, so the same definition also works on
pre-aggregated, rolled-up, prior-year and cumulative totals. Define new measures as plain
functions of the existing ones::

    def freight_share_ytd(totals):
        ytd = totals.year_to_date()
        return ratio_or_zero(total_shipping_cost(ytd), total_sales(ytd))

On empty input, counts and ratios are zero; sums and means are null.
"""

from collections.abc import Callable

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from lanewise.functions import shipments
from lanewise.functions.arithmetic import (
    MONEY_TOTAL_TYPE,
    coalesce_zero,
    ratio,
    ratio_or_zero,
)


def _indicator(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)


# Per-order expressions that are summed to produce each total.
BASE_METRICS: dict[str, Callable[[], Column]] = {
    "order_count": lambda: F.lit(1),
    "order_id_count": lambda: _indicator(F.col("order_id").isNotNull()),
    "delivered_count": lambda: _indicator(shipments.is_delivered()),
    "on_time_count": lambda: _indicator(shipments.is_on_time()),
    "late_count": lambda: _indicator(shipments.is_late()),
    "cancelled_count": lambda: _indicator(shipments.is_cancelled()),
    "sales_sum": lambda: F.col("sales_amount"),
    "product_cost_sum": lambda: F.col("product_cost"),
    "shipping_cost_sum": lambda: F.col("shipping_cost"),
    "shipping_cost_count": lambda: _indicator(F.col("shipping_cost").isNotNull()),
    "margin_sum": lambda: F.col("margin"),
    "margin_count": lambda: _indicator(F.col("margin").isNotNull()),
    "actual_days_sum": lambda: F.col("actual_days"),
    "actual_days_count": lambda: _indicator(F.col("actual_days").isNotNull()),
    "promised_days_sum": lambda: F.col("promised_days"),
    "promised_days_count": lambda: _indicator(F.col("promised_days").isNotNull()),
    "delay_days_sum": lambda: F.when(
        shipments.delay_days() > 0, shipments.delay_days()
    ),
    "delay_days_count": lambda: _indicator(shipments.delay_days() > 0),
}

_TIME_MEASURE_ERROR = (
    "A measure that looks back is no plain aggregate; pass it to evaluate_measures"
)


class Totals:
    """Additive totals for a group of orders, keyed by the names in ``BASE_METRICS``."""

    def __init__(self, resolver: Callable[[str], Column]):
        self._read = resolver

    def __getitem__(self, name: str) -> Column:
        return self._read(name)

    def columns(self, *names: str) -> list[Column]:
        """Return the given totals (default: all) as columns aliased to their names."""
        return [self[name].alias(name) for name in names or BASE_METRICS]

    def last_year(self) -> "Totals":
        """Return the totals for the same period last year."""
        raise ValueError(_TIME_MEASURE_ERROR)

    def year_to_date(self) -> "Totals":
        """Return the totals from 1 January through the end of the period."""
        raise ValueError(_TIME_MEASURE_ERROR)


Measure = Callable[[Totals], Column]

# Totals aggregated from order rows, rolled up from finer-grained totals, or read from columns.
ORDER_TOTALS = Totals(lambda name: F.sum(BASE_METRICS[name]()))
ROLLUP_TOTALS = Totals(F.sum)
ROW_TOTALS = Totals(F.col)


def window_totals(window: WindowSpec) -> Totals:
    """Sum finer-grained totals over ``window``."""
    return Totals(lambda name: F.sum(name).over(window))


def total_orders(totals: Totals = ORDER_TOTALS) -> Column:
    """Number of orders, regardless of status."""
    return coalesce_zero(totals["order_count"])


def delivered_orders(totals: Totals = ORDER_TOTALS) -> Column:
    """Number of orders with delivered status."""
    return coalesce_zero(totals["delivered_count"])


def on_time_orders(totals: Totals = ORDER_TOTALS) -> Column:
    """Number of orders delivered by the promised date."""
    return coalesce_zero(totals["on_time_count"])


def late_orders(totals: Totals = ORDER_TOTALS) -> Column:
    """Number of orders delivered late."""
    return coalesce_zero(totals["late_count"])


def otdr(totals: Totals = ORDER_TOTALS) -> Column:
    """On-time delivery rate: the on-time share of delivered orders."""
    return ratio_or_zero(totals["on_time_count"], totals["delivered_count"])


def cancellation_rate(totals: Totals = ORDER_TOTALS) -> Column:
    """Cancelled orders as a share of all orders."""
    return ratio_or_zero(totals["cancelled_count"], totals["order_count"])


def total_sales(totals: Totals = ORDER_TOTALS) -> Column:
    """Gross sales, including cancelled orders."""
    return totals["sales_sum"].cast(MONEY_TOTAL_TYPE)


def total_product_cost(totals: Totals = ORDER_TOTALS) -> Column:
    """Total cost of goods."""
    return totals["product_cost_sum"].cast(MONEY_TOTAL_TYPE)


def total_shipping_cost(totals: Totals = ORDER_TOTALS) -> Column:
    """Total shipping cost."""
    return totals["shipping_cost_sum"].cast(MONEY_TOTAL_TYPE)


def operating_margin(totals: Totals = ORDER_TOTALS) -> Column:
    """Sum of order margins, excluding orders with a null cost."""
    return totals["margin_sum"].cast(MONEY_TOTAL_TYPE)


def margin_rate(totals: Totals = ORDER_TOTALS) -> Column:
    """Operating margin as a share of sales."""
    return ratio_or_zero(totals["margin_sum"], totals["sales_sum"])


def average_ticket(totals: Totals = ORDER_TOTALS) -> Column:
    """Average sales amount per order."""
    return ratio_or_zero(totals["sales_sum"], totals["order_count"])


def avg_delivery_days(totals: Totals = ORDER_TOTALS) -> Column:
    """Mean days from order date to delivery date."""
    return ratio(totals["actual_days_sum"], totals["actual_days_count"])


def avg_promised_days(totals: Totals = ORDER_TOTALS) -> Column:
    """Mean days from order date to promised date."""
    return ratio(totals["promised_days_sum"], totals["promised_days_count"])


def avg_delay_days(totals: Totals = ORDER_TOTALS) -> Column:
    """Mean delay in days of orders delivered after the promised date, regardless of status."""
    return ratio(totals["delay_days_sum"], totals["delay_days_count"])


def sales_sply(totals: Totals) -> Column:
    """Sales in the same period last year."""
    return total_sales(totals.last_year())


def sales_yoy(totals: Totals) -> Column:
    """Year-over-year sales growth: 0 with no prior-year sales, else -1 with no current sales."""
    prior_year_sales = sales_sply(totals)
    return ratio_or_zero(
        coalesce_zero(total_sales(totals)) - prior_year_sales, prior_year_sales
    )


def otdr_sply(totals: Totals) -> Column:
    """On-time delivery rate in the same period last year."""
    return otdr(totals.last_year())


def otdr_yoy(totals: Totals) -> Column:
    """Year-over-year change in on-time delivery rate, as a difference, not relative growth."""
    return otdr(totals) - otdr_sply(totals)


def sales_ytd(totals: Totals) -> Column:
    """Sales from 1 January through the end of the period."""
    return total_sales(totals.year_to_date())


def margin_ytd(totals: Totals) -> Column:
    """Operating margin from 1 January through the end of the period."""
    return operating_margin(totals.year_to_date())


SERVICE_MEASURES = (
    total_orders,
    delivered_orders,
    on_time_orders,
    late_orders,
    otdr,
    cancellation_rate,
)
FINANCIAL_MEASURES = (
    total_sales,
    total_product_cost,
    total_shipping_cost,
    operating_margin,
    margin_rate,
    average_ticket,
)
LEAD_TIME_MEASURES = (avg_delivery_days, avg_promised_days, avg_delay_days)
TIME_MEASURES = (sales_sply, sales_yoy, otdr_sply, otdr_yoy, sales_ytd, margin_ytd)
HEADLINE_MEASURES = (*SERVICE_MEASURES, *FINANCIAL_MEASURES, *LEAD_TIME_MEASURES)

MEASURES: dict[str, Measure] = {
    measure.__name__: measure for measure in (*HEADLINE_MEASURES, *TIME_MEASURES)
}


def build_measure_columns(
    *measures: Measure, totals: Totals = ORDER_TOTALS
) -> list[Column]:
    """Return each measure as a column aliased to its function name."""
    return [measure(totals).alias(measure.__name__) for measure in measures]
