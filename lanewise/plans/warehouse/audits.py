"""Data quality audits: rule violations, promised date shifts, late data and duplicate orders."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.functions import shipments
from lanewise.functions.arithmetic import money_sum, coalesce_zero
from lanewise.functions.dates import in_date_range
from lanewise.operators.cleaning import normalize_dates
from lanewise.operators.ordered import with_running_aggregates
from lanewise.operators.periods import consecutive_run_id
from lanewise.operators.quantiles import quantile, add_cumulative_share
from lanewise.operators.star import Star, promised_date
from lanewise.sources import schemas
from lanewise.sources.inputs import read_input
from lanewise.sources.scratch import keeps_only_result, materialize
from lanewise.sources.warehouse import derive_star, read_star


def fact_rule_checks(star: Star) -> DataFrame:
    """Evaluate ten data quality rules in one pass, returning failed orders and sales per rule."""
    orders = star.fact
    for join_key, dimension in (
        ("carrier_id", star.carriers),
        ("product_id", star.products),
        ("customer_id", star.customers),
    ):
        orders = orders.join(
            dimension.select(join_key, F.lit(True).alias(f"known_{join_key}")),
            join_key,
            "left",
        )

    delivered_date = F.col("delivered_date")
    failure_conditions = {
        "null_order_id": F.col("order_id").isNull(),
        "unknown_customer": F.col("known_customer_id").isNull(),
        "unknown_product": F.col("known_product_id").isNull(),
        "unknown_carrier": F.col("known_carrier_id").isNull(),
        "outside_calendar": ~in_date_range("order_date", star.span),
        "no_promised_date": F.col("promised_date").isNull(),
        "delivered_before_order": delivered_date < F.col("order_date"),
        "delivered_without_date": shipments.is_delivered() & delivered_date.isNull(),
        "cancelled_with_date": shipments.is_cancelled() & delivered_date.isNotNull(),
        "missing_cost": F.col("shipping_cost").isNull()
        | F.col("product_cost").isNull(),
    }
    results = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.count("*").alias("checked_orders"),
            F.count_if(is_failed).alias("failed_orders"),
            coalesce_zero(money_sum(F.when(is_failed, F.col("sales_amount")))).alias(
                "failed_sales"
            ),
        )
        for rule, is_failed in failure_conditions.items()
    ]
    return orders.agg(F.array(*results).alias("results")).select(F.inline("results"))


def reconcile_fact_builds(staging: DataFrame) -> DataFrame:
    """Return the orders for which the enriched and basic fact builds keep different records.

    ``sales_gap`` sums to the difference in total sales between the two fact tables.
    """
    is_valid = shipments.is_valid()
    earliest_valid = F.min(
        F.when(is_valid, F.struct("order_date", "ingest_seq", "sales_amount"))
    )
    first_seen = F.min(
        F.struct("ingest_seq", "sales_amount", is_valid.alias("is_valid"))
    )
    enriched = F.col("enriched")
    basic = F.when(F.col("first.is_valid"), F.col("first"))
    sales_gap = enriched["sales_amount"] - coalesce_zero(basic["sales_amount"])
    return (
        normalize_dates(staging)
        .groupBy("order_id")
        .agg(earliest_valid.alias("enriched"), first_seen.alias("first"))
        .where(enriched["ingest_seq"] != F.col("first.ingest_seq"))
        .select(
            "order_id",
            F.when(basic.isNull(), "only_enriched")
            .otherwise("other_row")
            .alias("difference"),
            enriched["ingest_seq"].alias("enriched_seq"),
            basic["ingest_seq"].alias("basic_seq"),
            enriched["sales_amount"].alias("enriched_sales"),
            basic["sales_amount"].alias("basic_sales"),
            sales_gap.cast(schemas.MARGIN).alias("sales_gap"),
        )
    )


def audit_promised_dates(fact: DataFrame, carriers: DataFrame) -> DataFrame:
    """Compare each order's promised and delivered dates with the carrier's SLA date."""
    return promised_date(fact, carriers, "sla_date").select(
        "order_id",
        "carrier_id",
        "order_date",
        "promised_date",
        "sla_date",
        F.datediff("promised_date", "sla_date").alias("promise_shift_days"),
        (F.col("delivered_date") <= F.col("sla_date")).alias("met_sla"),
    )


def late_arrivals_by_month(orders: DataFrame) -> DataFrame:
    """Return each month's late-arriving orders and sales, and the days until 99% had arrived."""
    days_after_close = F.datediff(
        F.col("received_at").cast("date"), F.last_day("order_date")
    )
    arrivals = orders.groupBy(
        shipments.order_month().alias("month_start"),
        days_after_close.alias("days_after"),
    ).agg(F.count("*").alias("orders"), F.sum("sales_amount").alias("sales"))
    is_late = F.col("days_after") > 0
    return (
        add_cumulative_share(arrivals, ["month_start"], "days_after", "orders")
        .groupBy("month_start")
        .agg(
            F.sum("orders").alias("total_orders"),
            money_sum("sales").alias("total_sales"),
            coalesce_zero(F.sum(F.when(is_late, F.col("orders")))).alias(
                "orders_after_close"
            ),
            coalesce_zero(money_sum(F.when(is_late, F.col("sales")))).alias(
                "sales_after_close"
            ),
            quantile("days_after", 0.99).alias("days_to_99_pct"),
        )
    )


@keeps_only_result
def double_order_chains(orders: DataFrame) -> DataFrame:
    """Find duplicate purchases with different order ids on the same day or consecutive days.

    A purchase is identified by customer, product and amount. Chains are detected on its distinct
    dates instead of with a self-join, so that step's cost is independent of the orders per day.
    """
    purchase_key = ["customer_id", "product_id", "sales_amount"]
    candidates = materialize(
        orders.dropna(subset=purchase_key).select(
            "order_id", *purchase_key, "order_date", "ingest_seq"
        )
    )
    chain_window = Window.partitionBy(*purchase_key, "chain")
    chain_days = materialize(
        candidates.groupBy(*purchase_key, "order_date")
        .count()
        .withColumn(
            "chain", consecutive_run_id(purchase_key, F.unix_date("order_date"))
        )
        .withColumn("chain_orders", F.sum("count").over(chain_window))
        .where(F.col("chain_orders") > 1)
    )
    duplicates = materialize(candidates.join(chain_days, [*purchase_key, "order_date"]))
    numbered = with_running_aggregates(
        duplicates,
        [*purchase_key, "chain"],
        ["order_date", "ingest_seq"],
        chain_position=(F.sum, F.lit(1)),
        first=(F.min, F.struct("order_date", "ingest_seq", "order_id")),
    )
    return numbered.select(
        "order_id",
        "customer_id",
        "product_id",
        "order_date",
        "sales_amount",
        F.col("first.order_id").alias("first_order_id"),
        "chain_position",
        "chain_orders",
    )


def run_fact_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the fact table's referential integrity and consistency, and report affected sales."""
    return fact_rule_checks(read_star(spark, data_dir))


def run_fact_build_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile sales between the two fact builds at the order level."""
    return reconcile_fact_builds(read_input(spark, data_dir, "staging_shipments"))


def run_promised_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each order's promised and delivered dates against the carrier's SLA."""
    star = read_star(spark, data_dir)
    return audit_promised_dates(star.fact, star.carriers)


def run_late_arrivals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data that arrived after month end, to help decide when a month can be closed."""
    return late_arrivals_by_month(derive_star(spark, data_dir).fact)


def run_double_order_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases that were probably submitted more than once under different order ids."""
    return double_order_chains(derive_star(spark, data_dir).fact)
