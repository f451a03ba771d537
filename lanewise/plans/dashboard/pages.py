"""Dashboard pages: measures evaluated with predefined or ad hoc groupings and filters."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.domain import LANE_KEYS, DateRange
from lanewise.functions import measures as m
from lanewise.functions.arithmetic import ratio_or_zero
from lanewise.functions.shipments import order_month
from lanewise.operators.evaluation import (
    Grouping,
    Measures,
    Slicers,
    evaluate_measures,
    evaluate_subtotals,
)
from lanewise.operators.star import Star
from lanewise.sources.scratch import resolve_output_folder
from lanewise.sources.tables import store
from lanewise.sources.warehouse import read_star

# Page filters for established private customers ordering leisure products via express carriers.
LEISURE_EXPRESS_SLICE: Slicers = {
    "segment": "Particular",
    "tenure_years": lambda years: years >= 2,
    "category": ["Jardín", "Música"],
    "sla_days": lambda days: days <= 4,
}
LAST_FULL_YEAR = DateRange(date(2025, 1, 1), date(2025, 12, 31))


def freight_share(totals: m.Totals = m.ORDER_TOTALS) -> Column:
    """Return shipping cost as a share of sales."""
    return ratio_or_zero(m.total_shipping_cost(totals), m.total_sales(totals))


def otdr_ytd(totals: m.Totals) -> Column:
    """Return the year-to-date on-time delivery rate."""
    return m.otdr(totals.year_to_date())


def sales_ytd_yoy(totals: m.Totals) -> Column:
    """Return the growth of year-to-date sales over the same period last year."""
    return m.sales_yoy(totals.year_to_date())


def calendar_daily_orders(star: Star) -> DataFrame:
    """Return every calendar day with its attributes, order count and sales."""
    daily_totals = star.fact.groupBy(F.col("order_date").alias("date")).agg(
        *m.ORDER_TOTALS.columns("order_count", "sales_sum")
    )
    return star.calendar.join(daily_totals, "date", "left").select(
        *star.calendar.columns,
        *m.build_measure_columns(m.total_orders, m.total_sales, totals=m.ROW_TOTALS),
    )


def filtered_slice_measures(star: Star, where: Slicers, period: DateRange) -> DataFrame:
    """Compute orders, sales, on-time rate and margin rate for a slice, per quarter and in total.

    The grand total row has a null quarter and is returned even if no orders match the filters.
    """
    measures = (m.total_orders, m.total_sales, m.otdr, m.margin_rate)
    quarterly = evaluate_subtotals(
        star,
        measures,
        {"quarter": F.quarter("order_date")},
        where,
        period,
        total_if_empty=True,
    )
    return quarterly.drop("omitted_mask")


def measures_cube(star: Star) -> DataFrame:
    """Cube the main measures over region, carrier name, category and year (16 grouping sets)."""
    group_cols = {
        "dest_region": "dest_region",
        "carrier_name": "carrier_name",
        "category": "category",
        "year": F.year("order_date"),
    }
    measures = (
        m.total_orders,
        m.total_sales,
        m.operating_margin,
        m.otdr,
        m.margin_rate,
    )
    return evaluate_subtotals(star, measures, group_cols, cube=True)


def run_calendar_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order count and sales per calendar day, including days without orders."""
    return calendar_daily_orders(read_star(spark, data_dir))


def run_service_measures_by_carrier_month(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compute the six service measures per carrier name and month."""
    group_cols = {"carrier_name": "carrier_name", "month_start": order_month()}
    return evaluate_measures(read_star(spark, data_dir), m.SERVICE_MEASURES, group_cols)


def run_financial_measures_by_segment_category(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compute the six financial measures per customer segment and product category."""
    star = read_star(spark, data_dir)
    return evaluate_measures(star, m.FINANCIAL_MEASURES, ["segment", "category"])


def run_lead_time_measures_by_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute actual and promised lead times and late-order delay per region and carrier."""
    star = read_star(spark, data_dir)
    return evaluate_measures(star, (m.total_orders, *m.LEAD_TIME_MEASURES), LANE_KEYS)


def run_filtered_slice_measures(
    spark: SparkSession,
    data_dir: str,
    where: Slicers = LEISURE_EXPRESS_SLICE,
    period: DateRange = LAST_FULL_YEAR,
) -> DataFrame:
    """Compute measures per quarter and in total, filtered on all four dimensions."""
    return filtered_slice_measures(read_star(spark, data_dir), where, period)


def run_measures_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a pre-aggregated cube that the dashboard can slice without scanning the fact table."""
    cube = measures_cube(read_star(spark, data_dir))
    return store(cube, f"{resolve_output_folder(spark, output_dir)}/measures_cube")


def run_dashboard_measure_evaluation(
    spark: SparkSession,
    data_dir: str,
    measures: Measures | None = None,
    by: Grouping = ("segment", "carrier_name"),
    where: Slicers | None = None,
    grain: str | None = "quarter",
    period: DateRange | None = None,
    span: DateRange | None = None,
) -> DataFrame:
    """Evaluate base or derived measures for any grouping, filter and period.

    Returns a time series over the calendar if ``grain`` is set, and one row per group otherwise.
    Defaults to all base measures plus some derived ones. ``span`` sets the calendar's date range;
    orders outside it are grouped under a null period.
    """
    star = read_star(spark, data_dir)
    default_measures = (
        *m.HEADLINE_MEASURES,
        freight_share,
        *m.TIME_MEASURES,
        otdr_ytd,
        sales_ytd_yoy,
    )
    star = star.with_span(span) if span else star
    return evaluate_measures(
        star, measures or default_measures, by, where, period, grain
    )
