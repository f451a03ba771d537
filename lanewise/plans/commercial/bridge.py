"""Margin bridge: decomposition of the change in operating margin between two years."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.arithmetic import money_sum, coalesce_zero, ratio
from lanewise.operators.star import Star, join_product
from lanewise.sources.warehouse import read_star


def margin_bridge(star: Star, base_year: int, comparison_year: int) -> DataFrame:
    """Decompose each subcategory's change in margin into four additive effects.

    ``volume_effect`` is the change in order count times the base year's margin per order. The
    other effects are the per-order changes in sales, product cost and freight, weighted by the
    comparison year's order count. Subcategories sold in only one of the years have only a volume
    effect. Orders with an unknown cost are excluded, as they are from the margin itself.
    """
    year_filters = {
        "before": F.year("order_date") == base_year,
        "after": F.year("order_date") == comparison_year,
    }
    amount_cols = ("margin", "sales_amount", "product_cost", "shipping_cost")
    orders = star.fact.dropna(subset="margin").where(
        year_filters["before"] | year_filters["after"]
    )
    totals = (
        join_product(orders, star.products)
        .groupBy("category", "subcategory")
        .agg(
            *[
                F.count_if(condition).alias(f"orders_{suffix}")
                for suffix, condition in year_filters.items()
            ],
            *[
                coalesce_zero(money_sum(F.when(condition, F.col(amount_col)))).alias(
                    f"{amount_col}_{suffix}"
                )
                for amount_col in amount_cols
                for suffix, condition in year_filters.items()
            ],
        )
    )

    def avg_per_order(amount_col: str, suffix: str) -> Column:
        return ratio(f"{amount_col}_{suffix}", f"orders_{suffix}")

    def rate_effect(amount_col: str) -> Column:
        return (
            avg_per_order(amount_col, "after") - avg_per_order(amount_col, "before")
        ) * F.col("orders_after")

    baseline_margin = F.coalesce(
        avg_per_order("margin", "before"), avg_per_order("margin", "after")
    )
    return totals.select(
        "category",
        "subcategory",
        "orders_before",
        "orders_after",
        "margin_before",
        "margin_after",
        ((F.col("orders_after") - F.col("orders_before")) * baseline_margin).alias(
            "volume_effect"
        ),
        coalesce_zero(rate_effect("sales_amount")).alias("ticket_effect"),
        coalesce_zero(-rate_effect("product_cost")).alias("product_cost_effect"),
        coalesce_zero(-rate_effect("shipping_cost")).alias("freight_effect"),
    )


def run_margin_bridge(
    spark: SparkSession, data_dir: str, before: int = 2024, after: int = 2025
) -> DataFrame:
    """Attribute the margin change between two years to volume, ticket, product cost and freight."""
    return margin_bridge(read_star(spark, data_dir), before, after)
