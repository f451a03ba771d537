"""Features that are available at the time an order is placed.

All features are low-cardinality categoricals, so any number of orders aggregates to a small table
of counts before training. To avoid target leakage, none uses the status, delivery date or arrival.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.arithmetic import as_column, ratio
from lanewise.functions.dates import iso_weekday
from lanewise.sources.scratch import materialize

# Order models are trained on orders placed before this date.
TRAINING_CUTOFF = date(2026, 1, 1)

Features = dict[str, Column]


def clamp(value: Column, low: int, high: int) -> Column:
    """Clamp ``value`` between ``low`` and ``high``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def log_bucket(value: Column | str, steps_per_doubling: int = 1) -> Column:
    """Bucket a number on a logarithmic scale. Non-positive values return null."""
    return F.round(F.log2(as_column(value).cast("double")) * steps_per_doubling).cast(
        "int"
    )


def goods() -> Column:
    """Concatenate category and subcategory, since subcategory names are not unique."""
    return F.concat_ws(" / ", "category", "subcategory")


def unit_count_bucket() -> Column:
    """Bucket the unit count, inferred from the order amounts and the base cost or price."""
    implied_units = F.coalesce(
        ratio("product_cost", "base_cost"), ratio("sales_amount", "base_price")
    )
    return log_bucket(implied_units, 2)


def route_features() -> Features:
    """Return carrier, destination, product, order date and promise slack features."""
    return {
        "carrier": F.col("carrier_id"),
        "destination": F.col("dest_region"),
        "lane": F.concat_ws(" / ", "carrier_id", "dest_region"),
        "goods": goods(),
        "weekday": iso_weekday("order_date"),
        "season": F.month("order_date"),
        "promise_slack": clamp(F.col("promised_days") - F.col("sla_days"), -3, 5),
    }


def buyer_features() -> Features:
    """Return customer segment, tenure, same-region shipping and order amount features."""
    return {
        "buyer": F.col("segment"),
        "tenure": clamp(F.col("tenure_years"), 0, 10),
        "ships_home": F.col("dest_region") == F.col("region"),
        "amount": log_bucket("sales_amount"),
    }


def split_by_date(
    orders: DataFrame,
    features: Features,
    passthrough_cols: list[Column | str],
    cutoff: date,
) -> tuple[DataFrame, DataFrame]:
    """Split orders into train (before ``cutoff``) and test (on or after ``cutoff``) sets.

    Both contain ``passthrough_cols`` and the features.
    """
    examples = materialize(
        orders.select(
            *passthrough_cols,
            *[expr.alias(name) for name, expr in features.items()],
            (F.col("order_date") < F.lit(cutoff)).alias("is_past"),
        )
    )
    return examples.where("is_past"), examples.where(~F.col("is_past"))
