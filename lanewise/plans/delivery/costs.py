"""Late delivery costs and carrier penalty settlement."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.domain import LANE_KEYS
from lanewise.functions import shipments
from lanewise.functions.arithmetic import (
    MONEY_TOTAL_TYPE,
    money_sum,
    coalesce_zero,
    ratio,
)
from lanewise.functions.keys import prefixed_key
from lanewise.sources.inputs import validate_input_schemas, read_input
from lanewise.sources.scratch import (
    keeps_only_result,
    materialize,
    resolve_output_folder,
)
from lanewise.sources.tables import store
from lanewise.sources.warehouse import read_orders

GRACE_DAYS = 2
_PENALTY_TERM_COLUMNS = (
    "valid_from",
    "valid_to",
    "daily_rate",
    "order_cap",
    "monthly_cap_share",
)


def late_delivery_cost(
    fact: DataFrame, tickets: DataFrame, redispatches: DataFrame
) -> DataFrame:
    """Aggregate the tickets, re-dispatches and cost per order of each lane's late orders.

    Lanes without late orders are omitted. The cost per on-time order is included as a baseline.
    Charges are aggregated per order before the join, so a placeholder id cannot skew it.
    """
    charges = tickets.dropDuplicates(["ticket_id"]).unionByName(redispatches, True)
    aggregates = {
        "ticket_count": F.count("ticket_id"),
        "redispatch_count": F.count("redispatch_id"),
        "support_cost": F.sum("support_cost"),
        "redispatch_cost": F.sum("redispatch_cost"),
        "total_cost": F.sum(F.coalesce("support_cost", "redispatch_cost")),
    }
    order_charges = charges.groupBy("order_id").agg(
        *[expr.alias(n) for n, expr in aggregates.items()]
    )

    is_late = shipments.is_late()
    is_on_time = shipments.is_on_time()

    def sum_if(name: str, condition: Column) -> Column:
        return coalesce_zero(F.sum(F.when(condition, F.col(name))))

    def cost_per_order(condition: Column) -> Column:
        return ratio(sum_if("total_cost", condition), F.count_if(condition))

    return (
        fact.where(is_late | is_on_time)
        .join(order_charges, "order_id", "left")
        .groupBy(*LANE_KEYS)
        .agg(
            F.count_if(is_late).alias("late_orders"),
            *[sum_if(name, is_late).alias(name) for name in aggregates],
            cost_per_order(is_late).alias("cost_per_late_order"),
            cost_per_order(is_on_time).alias("cost_per_on_time_order"),
        )
        .where(F.col("late_orders") > 0)
    )


def join_penalty_terms(df: DataFrame, terms: DataFrame, date_col: str) -> DataFrame:
    """Add a ``terms`` column with the carrier's latest terms valid on ``date_col``, or null.

    Each carrier's few agreements are collected into one array, so the join cannot fan out.
    """
    latest_first = F.sort_array(
        F.collect_list(F.struct("terms_id", *_PENALTY_TERM_COLUMNS)), asc=False
    )
    terms_by_carrier = terms.groupBy("carrier_id").agg(latest_first.alias("terms"))

    def is_in_effect(term: Column) -> Column:
        return F.col(date_col).between(
            term["valid_from"], F.coalesce(term["valid_to"], F.col(date_col))
        )

    joined = df.join(terms_by_carrier, "carrier_id", "left")
    return joined.withColumn("terms", F.get(F.filter("terms", is_in_effect), 0))


def compute_delivery_penalties(
    fact: DataFrame, terms: DataFrame, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Compute the ``is_overdue`` flag and penalty ``amount`` for each order with a delivery date.

    Once the grace period is exceeded, the full delay is charged under the terms in effect on the
    order date.
    """
    delay = shipments.delay_days()
    is_overdue = (delay > grace_days).eqNullSafe(True)
    amount = F.least(F.col("terms.daily_rate") * delay, F.col("terms.order_cap"))
    return join_penalty_terms(
        fact.dropna(subset="delivered_date"), terms, "order_date"
    ).select(
        "carrier_id",
        F.trunc("delivered_date", "month").alias("month_start"),
        "order_id",
        "promised_date",
        "delivered_date",
        delay.alias("delay_days"),
        prefixed_key("TERMS-", "terms.terms_id").alias("terms"),
        "terms.daily_rate",
        "terms.order_cap",
        F.when(is_overdue, amount).alias("amount"),
        "shipping_cost",
        is_overdue.alias("is_overdue"),
    )


def compute_monthly_penalties(deliveries: DataFrame, terms: DataFrame) -> DataFrame:
    """Sum penalties per carrier and month with overdue orders, capped at a share of freight."""
    monthly_totals = deliveries.groupBy("carrier_id", "month_start").agg(
        F.count_if("is_overdue").alias("penalty_orders"),
        F.count_if(F.col("is_overdue") & F.col("amount").isNull()).alias(
            "unpriced_orders"
        ),
        coalesce_zero(money_sum("amount")).alias("gross_penalty"),
        F.sum("shipping_cost").alias("freight"),
    )
    cap = F.round(F.col("terms.monthly_cap_share") * F.col("freight"), 2).cast(
        MONEY_TOTAL_TYPE
    )
    return (
        join_penalty_terms(
            monthly_totals.where(F.col("penalty_orders") > 0), terms, "month_start"
        )
        .withColumns({"monthly_cap": cap, "penalty_due": F.least("gross_penalty", cap)})
        .drop("freight", "terms")
    )


def run_late_delivery_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the support and re-dispatch cost of each lane's late deliveries."""
    tickets, redispatches = (
        read_input(spark, data_dir, n) for n in ("support_tickets", "redispatches")
    )
    return late_delivery_cost(read_orders(spark, data_dir), tickets, redispatches)


@keeps_only_result
def run_penalty_settlement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Settle the penalty that each carrier owes per month for orders over 48 hours late.

    Charged orders are written to the ``penalty_statement`` table. Each run overwrites the table,
    so reruns never charge an order twice.
    """
    validate_input_schemas(spark, data_dir, "carrier_penalty_terms")
    terms = read_input(spark, data_dir, "carrier_penalty_terms")
    deliveries = materialize(
        compute_delivery_penalties(read_orders(spark, data_dir), terms)
    )
    charged_orders = deliveries.dropna(subset="amount").drop(
        "shipping_cost", "is_overdue"
    )
    store(
        charged_orders, f"{resolve_output_folder(spark, output_dir)}/penalty_statement"
    )
    return compute_monthly_penalties(deliveries, terms)
