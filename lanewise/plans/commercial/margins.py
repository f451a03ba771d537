"""Margin and freight analysis by product category, including loss-making orders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions import measures as m
from lanewise.functions.arithmetic import ratio
from lanewise.functions.shipments import order_month
from lanewise.operators.bootstrap import bootstrap_ratio
from lanewise.operators.evaluation import evaluate_subtotals
from lanewise.operators.quantiles import exact_quantiles
from lanewise.operators.relational import null_safe_join, top_n_per_group
from lanewise.operators.star import Star, join_product
from lanewise.sources import schemas
from lanewise.sources.scratch import keeps_only_result, materialize
from lanewise.sources.warehouse import derive_star, read_star


def avg_shipping_cost(totals: m.Totals = m.ORDER_TOTALS) -> Column:
    """Return the average shipping cost, ignoring orders where it is null."""
    return ratio(totals["shipping_cost_sum"], totals["shipping_cost_count"])


def category_margin(star: Star) -> DataFrame:
    """Roll up average shipping cost and margin rate by subcategory, category and grand total."""
    measures = (
        m.total_orders,
        m.total_sales,
        avg_shipping_cost,
        m.operating_margin,
        m.margin_rate,
    )
    grouping_id = F.col("omitted_mask")
    level = (
        F.when(grouping_id == 0, "subcategory")
        .when(grouping_id == 1, "category")
        .otherwise("total")
    )
    rollup = evaluate_subtotals(star, measures, ["category", "subcategory"])
    return rollup.select(level.alias("level"), "*").drop("omitted_mask")


def worst_loss_orders(star: Star, top_n: int = 10) -> DataFrame:
    """Return the largest losses per category and month, flagging those due to freight alone."""
    loss_orders = join_product(star.fact.where(F.col("margin") < 0), star.products)
    top_losses = top_n_per_group(
        loss_orders.withColumn("month_start", order_month()),
        ["category", "month_start"],
        ["margin", "ingest_seq"],
        top_n,
    )
    return top_losses.select(
        "category",
        "month_start",
        F.col("position").cast("long"),
        "order_id",
        "product_id",
        "sales_amount",
        "shipping_cost",
        "margin",
        (F.col("sales_amount") >= F.col("product_cost")).alias("caused_by_freight"),
    )


@keeps_only_result
def freight_outliers(star: Star, factor: int = 3) -> DataFrame:
    """Return orders whose shipping cost exceeds ``factor`` times their peer group's exact median.

    Peers have the same carrier, region, category and subcategory, and a positive shipping cost.
    """
    peer_keys = ["carrier_id", "dest_region", "category", "subcategory"]
    cost = F.col("shipping_cost")
    median = F.col("median_cost")
    charged_orders = materialize(
        join_product(star.fact.where(cost > 0), star.products).select(
            "order_id", *peer_keys, cost
        )
    )
    medians = exact_quantiles(
        charged_orders, peer_keys, "shipping_cost", median_cost=0.5
    )
    return (
        null_safe_join(charged_orders, medians, peer_keys)
        .where(cost > factor * median)
        .select(
            "order_id",
            "carrier_id",
            cost,
            F.col("count").alias("peer_orders"),
            median,
            (cost - median).cast(schemas.MONEY).alias("excess_cost"),
        )
    )


def _get_product_orders_with_margin(star: Star) -> DataFrame:
    return join_product(star.fact.dropna(subset="margin"), star.products)


@keeps_only_result
def approx_margin_quantiles(star: Star, rank_error: float = 0.001) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of order margin per category and year.

    Each estimate is an actual order's margin, with a relative rank error of at most ``rank_error``.
    """
    quantiles = {"margin_p05": 0.05, "margin_p50": 0.5, "margin_p95": 0.95}
    group_cols = ["category", "year"]
    margin = F.col("margin")
    orders = _get_product_orders_with_margin(star).withColumn(
        "year", F.year("order_date")
    )
    orders = materialize(orders.select(*group_cols, margin))
    sketch = F.percentile_approx(
        margin.cast("double"), [*quantiles.values()], round(1 / rank_error)
    )
    estimates = materialize(orders.groupBy(*group_cols).agg(sketch.alias("estimates")))
    # The sketch uses doubles, which can lose precision, so map each estimate to its exact margin.
    quantile_cols = [
        F.min(F.when(margin.cast("double") == F.col("estimates")[i], margin)).alias(
            name
        )
        for i, name in enumerate(quantiles)
    ]
    with_estimates = null_safe_join(orders, estimates, group_cols)
    return with_estimates.groupBy(*group_cols).agg(
        *m.build_measure_columns(m.total_orders), *quantile_cols
    )


def margin_rate_bootstrap(star: Star, resamples: int = 400) -> DataFrame:
    """Compute each category's margin rate with a 95% bootstrap confidence interval."""
    intervals = bootstrap_ratio(
        _get_product_orders_with_margin(star),
        "category",
        "order_id",
        "margin",
        "sales_amount",
        resamples,
    )
    return intervals.toDF(
        "category", "total_orders", "margin_rate", "rate_low", "rate_high"
    )


def run_category_margin_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shipping cost and margin by category and subcategory."""
    return category_margin(read_star(spark, data_dir))


def run_worst_loss_orders(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the orders with the largest losses in each category and month."""
    return worst_loss_orders(derive_star(spark, data_dir), top)


def run_freight_outliers(
    spark: SparkSession, data_dir: str, factor: int = 3
) -> DataFrame:
    """Find orders with a much higher shipping cost than comparable orders."""
    return freight_outliers(read_star(spark, data_dir), factor)


def run_approx_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the order margin distribution per category and year with approximate quantiles."""
    return approx_margin_quantiles(read_star(spark, data_dir))


def run_margin_rate_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate margin rate confidence intervals per category, to tell differences from noise."""
    return margin_rate_bootstrap(read_star(spark, data_dir))
