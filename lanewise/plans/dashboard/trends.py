"""Time-series reports: year-over-year comparisons and year-to-date totals."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.domain import REPORTING_DATE, DateRange
from lanewise.functions import measures as m
from lanewise.functions.dates import in_date_range
from lanewise.operators.evaluation import evaluate_over_time
from lanewise.operators.periods import PERIOD_COL
from lanewise.operators.star import join_customer
from lanewise.sources.warehouse import read_star

SALES_PACE_PERIOD = DateRange(date(2025, 2, 1), REPORTING_DATE)

_SALES_GROWTH_MEASURES = {
    "sales": m.total_sales,
    "sales_sply": m.sales_sply,
    "sales_yoy": m.sales_yoy,
}


def sales_ytd_sply(totals: m.Totals) -> Column:
    """Return year-to-date sales for the same period last year, including any leap day in it."""
    return m.sales_sply(totals.year_to_date())


def run_monthly_time_intelligence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report year-over-year sales and on-time rate, and year-to-date sales and margin, by month."""
    measures = {
        **_SALES_GROWTH_MEASURES,
        "otdr": m.otdr,
        "otdr_sply": m.otdr_sply,
        "otdr_yoy": m.otdr_yoy,
        "sales_ytd": m.sales_ytd,
        "margin_ytd": m.margin_ytd,
    }
    monthly = evaluate_over_time(read_star(spark, data_dir), measures, "month")
    return monthly.withColumnRenamed(PERIOD_COL, "month_start")


def run_sales_yoy_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly sales per destination region with the same month last year."""
    monthly = evaluate_over_time(
        read_star(spark, data_dir), _SALES_GROWTH_MEASURES, "month", ["dest_region"]
    )
    return monthly.withColumnRenamed(PERIOD_COL, "month_start")


def run_otdr_yoy_by_carrier_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the quarterly on-time rate per carrier name and its year-over-year change."""
    measures = ["delivered_orders", "otdr", "otdr_sply", "otdr_yoy"]
    quarterly = evaluate_over_time(
        read_star(spark, data_dir), measures, "quarter", ["carrier_name"]
    )
    return quarterly.select(
        "carrier_name",
        F.year(PERIOD_COL).alias("year"),
        F.quarter(PERIOD_COL).alias("quarter"),
        *measures
    )


def run_daily_sales_pace_by_category(
    spark: SparkSession, data_dir: str, period: DateRange = SALES_PACE_PERIOD
) -> DataFrame:
    """Compare daily and year-to-date sales per category with last year, for days in ``period``."""
    measures = {
        "sales": m.total_sales,
        "sales_sply": m.sales_sply,
        "sales_ytd": m.sales_ytd,
        "sales_ytd_sply": sales_ytd_sply,
    }
    daily = evaluate_over_time(
        read_star(spark, data_dir), measures, "day", ["category"]
    )
    return daily.where(in_date_range(PERIOD_COL, period)).withColumnRenamed(
        PERIOD_COL, "date"
    )


def run_product_ytd_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report year-to-date sales and margin per product, forward-filling months without orders."""
    star = read_star(spark, data_dir)
    monthly = evaluate_over_time(
        star, [m.sales_ytd, m.margin_ytd], "month", ["product_id"]
    )
    return monthly.withColumnRenamed(PERIOD_COL, "month_start")


def run_customer_sales_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yearly sales per customer with the prior year to show growth, decline and churn."""
    star = read_star(spark, data_dir)
    yearly = evaluate_over_time(star, _SALES_GROWTH_MEASURES, "year", ["customer_id"])
    # Join after aggregating to avoid skew: even the largest customer has only one row per year.
    return join_customer(yearly, star.customers).select(
        "customer_id",
        F.year(PERIOD_COL).alias("year"),
        "segment",
        *_SALES_GROWTH_MEASURES
    )
