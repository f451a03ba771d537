"""Customer sales ranking, cohort retention and repurchase rates after a late first delivery."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.domain import REPORTING_DATE
from lanewise.functions import measures as m
from lanewise.functions.arithmetic import money_sum, ratio
from lanewise.functions.dates import month_index
from lanewise.functions.shipments import order_month, order_sort_key
from lanewise.operators.ordered import with_running_aggregates
from lanewise.operators.relational import top_n_per_group
from lanewise.operators.star import Star, join_customer
from lanewise.sources.scratch import materialize
from lanewise.sources.warehouse import read_orders, read_star


def customer_sales_ranking(fact: DataFrame) -> DataFrame:
    """Rank all customers by descending sales, with the cumulative share of total sales."""
    customer_totals = materialize(
        fact.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(
            *m.build_measure_columns(m.total_orders, m.total_sales, m.operating_margin),
            F.max("order_date").alias("last_order_date"),
            *m.build_measure_columns(m.otdr),
        )
    )
    ranked = with_running_aggregates(
        customer_totals,
        [],
        [-F.col("total_sales"), "customer_id"],
        position=(F.sum, F.lit(1)),
        sales_so_far=(F.sum, "total_sales"),
    )
    grand_total_sales = customer_totals.agg(F.sum("total_sales")).scalar()
    return ranked.select(
        "customer_id",
        "position",
        *customer_totals.columns[1:],
        ratio("sales_so_far", grand_total_sales).alias("cumulative_share"),
    )


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by the month of their first order."""
    customer_months = (
        fact.dropna(subset="customer_id")
        .groupBy("customer_id", order_month().alias("month"))
        .agg(F.sum("sales_amount").alias("sales"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = month_index("month") - month_index("cohort_month")
    cohorts = customer_months.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(F.count("*").alias("active_customers"), money_sum("sales").alias("sales"))
    # Every customer is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_customers"),
        "active_customers",
        ratio("active_customers", cohort_size).alias("retention"),
        "sales",
    )


def repurchase_after_delay(
    star: Star, within_days: int = 90, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute repurchase rate and days to repurchase by segment and first-order SLA flag.

    Only customers whose first order is at least ``within_days`` before ``as_of`` are counted.
    """
    orders = star.fact.dropna(subset="customer_id")
    is_first_order = F.col("position") == 1
    eligible_customers = (
        top_n_per_group(orders, ["customer_id"], order_sort_key(), 2)
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_date"),
            F.max(F.when(is_first_order, F.col("sla_flag"))).alias("sla_flag"),
            F.max(F.when(~is_first_order, F.col("order_date"))).alias("second_date"),
        )
        .where(F.col("first_date") <= F.lit(as_of - timedelta(days=within_days)))
    )
    gap_days = F.datediff("second_date", "first_date")
    days_to_repurchase = F.when(gap_days <= within_days, gap_days)
    return (
        join_customer(eligible_customers, star.customers)
        .groupBy("segment", "sla_flag")
        .agg(
            F.count("*").alias("customers"),
            F.count(days_to_repurchase).alias("returned_customers"),
            ratio(F.count(days_to_repurchase), F.count("*")).alias("return_rate"),
            F.avg(days_to_repurchase).alias("avg_days_to_return"),
        )
    )


def run_customer_sales_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by sales, with cumulative share, margin and on-time delivery rate."""
    return customer_sales_ranking(read_orders(spark, data_dir))


def run_customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for each monthly cohort of new customers."""
    return customer_cohort_retention(read_orders(spark, data_dir))


def run_repurchase_after_delay(
    spark: SparkSession,
    data_dir: str,
    within_days: int = 90,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Measure whether customers with a late first delivery repurchase less often or later."""
    return repurchase_after_delay(read_star(spark, data_dir), within_days, as_of)
