"""Row-level shipment expressions. Date columns must already be parsed."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.domain import CANCELLED, DELIVERED, LATE, ON_TIME, PENDING


def is_valid() -> Column:
    """Whether the record has an order date and a positive sales amount. Never null."""
    sales = F.col("sales_amount")
    return F.col("order_date").isNotNull() & sales.isNotNull() & (sales > 0)


def actual_days() -> Column:
    """Days from order date to delivery date; negative if delivery precedes the order."""
    return F.datediff("delivered_date", "order_date")


def promised_days() -> Column:
    """Days from order date to promised date."""
    return F.datediff("promised_date", "order_date")


def delay_days() -> Column:
    """Days from promised date to delivery date; zero or negative if on time."""
    return F.datediff("delivered_date", "promised_date")


def order_margin() -> Column:
    """Sales amount minus shipping and product costs; null if either cost is null."""
    return F.col("sales_amount") - F.col("shipping_cost") - F.col("product_cost")


def order_month() -> Column:
    """Order date truncated to the first day of the month."""
    return F.trunc("order_date", "month")


def is_within_promised_date() -> Column:
    """Whether delivery was on or before the promised date, regardless of status. Never null."""
    return (F.col("delivered_date") <= F.col("promised_date")).eqNullSafe(True)


def is_past_promised_date() -> Column:
    """Whether delivery occurred after the promised date or with no promised date. Never null."""
    return F.col("delivered_date").isNotNull() & ~is_within_promised_date()


def sla_flag() -> Column:
    """SLA status (on time, late or pending), based on dates only."""
    return (
        F.when(is_within_promised_date(), ON_TIME)
        .when(is_past_promised_date(), LATE)
        .otherwise(PENDING)
    )


def is_delivered() -> Column:
    """Whether the status is delivered. Never null."""
    return F.col("status").eqNullSafe(DELIVERED)


def is_cancelled() -> Column:
    """Whether the status is cancelled. Never null."""
    return F.col("status").eqNullSafe(CANCELLED)


def is_on_time() -> Column:
    """Whether the status is delivered and delivery was on time. Never null."""
    return is_delivered() & is_within_promised_date()


def is_late() -> Column:
    """Whether the status is delivered and delivery was late. Never null."""
    return is_delivered() & is_past_promised_date()


def order_sort_key() -> list[Column | str]:
    """Ascending chronological sort key: order date, then order id with null ids last."""
    return ["order_date", F.col("order_id").isNull(), "order_id"]
