"""Approximate distinct customer counts over overlapping periods, using Theta sketches.

Distinct counts are not additive, but Theta sketches are mergeable: sketches are built once at the
finest grain and unioned for longer periods. A merged sketch retains the smallest customer hashes,
so it is exact for small groups and independent of row order.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.domain import REPORTING_PERIOD, DateRange
from lanewise.functions import shipments
from lanewise.functions.dates import MONTHS_PER_PERIOD, period_start
from lanewise.sources.warehouse import read_orders

# 2**14 hashes take 128 kB and give a standard error of 0.8%.
SKETCH_LG_NOM_ENTRIES = 14


def _build_customer_sketches(
    orders: DataFrame, group_cols: list[Column | str], lg_nom_entries: int
) -> DataFrame:
    # Hash the ID first because the sketch ignores empty strings.
    customer_sketch = F.theta_sketch_agg(F.xxhash64("customer_id"), lg_nom_entries)
    return (
        orders.dropna(subset="customer_id")
        .groupBy(*group_cols)
        .agg(F.count("*").alias("orders"), customer_sketch.alias("customers"))
    )


def _estimate_sketch_union(lg_nom_entries: int) -> Column:
    return F.theta_sketch_estimate(F.theta_union_agg("customers", lg_nom_entries))


def approx_active_customers(
    fact: DataFrame, lg_nom_entries: int = SKETCH_LG_NOM_ENTRIES
) -> DataFrame:
    """Count orders and estimate distinct customers per region by month, quarter and year."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            period_start("month", grain).alias("period_start"),
        )
        for grain in MONTHS_PER_PERIOD
    ]
    return (
        _build_customer_sketches(
            fact,
            ["dest_region", shipments.order_month().alias("month")],
            lg_nom_entries,
        )
        .select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start", "dest_region")
        .agg(
            F.sum("orders").alias("total_orders"),
            _estimate_sketch_union(lg_nom_entries).alias("active_customers"),
        )
    )


def approx_delayed_customers_rolling(
    fact: DataFrame,
    period: DateRange = REPORTING_PERIOD,
    days: int = 30,
    lg_nom_entries: int = SKETCH_LG_NOM_ENTRIES,
) -> DataFrame:
    """Count late deliveries and affected customers per carrier and day over the last ``days``."""
    start_date = F.greatest("delivered_date", F.lit(period.first))
    end_date = F.least(F.date_add("delivered_date", days - 1), F.lit(period.last))
    late_orders = fact.where(shipments.is_late() & (start_date <= end_date))
    return (
        _build_customer_sketches(
            late_orders, ["carrier_id", "delivered_date"], lg_nom_entries
        )
        .withColumn("date", F.explode(F.sequence(start_date, end_date)))
        .groupBy("carrier_id", "date")
        .agg(
            F.sum("orders").alias("late_orders"),
            _estimate_sketch_union(lg_nom_entries).alias("delayed_customers"),
        )
    )


def run_approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active customers per region by month, quarter and year."""
    return approx_active_customers(read_orders(spark, data_dir))


def run_approx_delayed_customers_rolling(
    spark: SparkSession, data_dir: str, period: DateRange = REPORTING_PERIOD
) -> DataFrame:
    """Estimate distinct customers with late deliveries per carrier over a rolling 30-day window."""
    return approx_delayed_customers_rolling(read_orders(spark, data_dir), period)
