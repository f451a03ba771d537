"""Incremental merge of a batch into the fact table, with the same result as a full rebuild.

The cost scales with the orders that the batch can affect: later orders from the same customers,
and orders within one moving-average window of a batch order. Fact scans are filtered to the
batch's orders, customers, carriers and dates, so files with no matches are skipped. Earlier year
partitions are read only for customers and carriers with too little history in the recent ones.

Purchase sequences and moving averages are computed on a narrow projection. Full rows are joined
back last, on order id, so a hot customer key never concentrates them in one task.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.domain import MOVING_AVERAGE_ORDERS
from lanewise.functions.shipments import order_sort_key
from lanewise.operators import changes
from lanewise.operators.cleaning import clean_orders
from lanewise.operators.fact import with_moving_avg_delivery
from lanewise.operators.ordered import with_running_aggregates
from lanewise.operators.relational import (
    build_pruning_filter,
    flag_possible_matches,
    build_range_filter,
    null_safe_join,
)
from lanewise.operators.star import ORDER_YEAR
from lanewise.plans.warehouse.build import ensure_fact
from lanewise.sources import schemas
from lanewise.sources.inputs import validate_input_schemas, read_input
from lanewise.sources.scratch import materialize, resolve_output_folder, scratch_scope
from lanewise.sources.tables import StoredTable
from lanewise.sources.warehouse import fact_table, with_order_year

_SEQUENCE_COLUMNS = ("purchase_seq", "moving_avg_days")
_CARRIER_DAY_KEY = ("carrier_id", "order_date")
_ENTERS, _REPLACES = "_enters", "_replaces"
# The lookup columns for an order's full row, and the alias for a recomputed column's old value.
_ADDRESS = ("order_id", _ENTERS, "order_date")
_HELD = "_held"


def with_lineage_columns(fact: StoredTable) -> StoredTable:
    """Extend the schema with merge and correction lineage columns (null after a full build)."""
    lineage_types = {"from_batch": schemas.BOOLEAN, "action": schemas.TEXT}
    return replace(
        fact,
        schema=schemas.build_schema(
            **schemas.column_types(fact.schema) | lineage_types
        ),
    )


@scratch_scope()
def merge_load(fact: StoredTable, batch: DataFrame) -> None:
    """Merge the raw records of ``batch`` into the fact table, without rereading older staging.

    A record is upserted if its order is new or it predates the stored row, so replaying a batch
    writes nothing.
    """
    fact = with_lineage_columns(fact)
    cleaned = clean_orders(batch, "batch_seq").withColumn("from_batch", F.lit(True))
    candidates = changes.with_previous_row(fact, cleaned)
    should_upsert = changes.is_new_key() | (
        F.col("order_date") < F.col("previous.order_date")
    )
    replace_orders(fact, candidates.where(should_upsert))


def replace_orders(fact: StoredTable, orders: DataFrame) -> None:
    """Upsert rows from ``changes.with_previous_row`` and recompute affected sequence columns."""
    fact_cols = [
        name for name in fact.schema.names if name in (*orders.columns, ORDER_YEAR)
    ]
    orders = materialize(
        with_order_year(orders).select(*fact_cols, changes.PREVIOUS_COL)
    )
    if orders.isEmpty():
        return
    superseded = changes.get_previous_rows(orders)
    key_cols = ["customer_id", *_CARRIER_DAY_KEY, ORDER_YEAR]
    new_and_old_keys = F.array(F.struct(*key_cols), changes.previous(*key_cols))
    changed_keys = orders.select(F.inline(new_and_old_keys)).dropna(subset="order_date")

    existing = fact.read().withColumns({_ENTERS: F.lit(False), _REPLACES: F.lit(True)})
    retained = null_safe_join(
        existing, superseded.select("order_id"), ["order_id"], "left_anti"
    )
    incoming = orders.withColumns(
        {_ENTERS: F.lit(True), _REPLACES: ~changes.is_new_key()}
    )
    incoming = incoming.drop(changes.PREVIOUS_COL)
    merged = retained.unionByName(incoming, allowMissingColumns=True)
    is_recent = F.col(ORDER_YEAR) >= changed_keys.agg(F.min(ORDER_YEAR)).first()[0]
    sequence_updates = _recompute_purchase_seq(
        merged, changed_keys, is_recent
    ).unionByName(
        _recompute_moving_average(merged, changed_keys, is_recent),
        allowMissingColumns=True,
    )
    full_rows = existing.unionByName(incoming, allowMissingColumns=True)
    fact.upsert(
        _apply_sequence_updates(full_rows, sequence_updates), replaces=F.col(_REPLACES)
    )


def _apply_sequence_updates(full_rows: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the full rows that match ``updates``, with the new sequence column values applied."""
    join_keys = ["order_id", _ENTERS]
    agg_exprs = [
        F.max(name).alias(name) for name in updates.columns if name not in join_keys
    ]
    updates = materialize(
        updates.repartition(*join_keys).groupBy(*join_keys).agg(*agg_exprs)
    )
    existing_updates = updates.where(~F.col(_ENTERS))
    pruning_filter = build_pruning_filter(
        existing_updates, ORDER_YEAR
    ) & build_pruning_filter(existing_updates, "order_id")
    candidates = full_rows.where(F.col(_ENTERS) | pruning_filter)
    hashes = updates.select(F.hash("order_id").alias("hash"))
    candidates = flag_possible_matches(candidates, "order_id", hashes, "_wanted").where(
        "_wanted"
    )
    joined = null_safe_join(
        candidates, updates.drop(ORDER_YEAR).hint("shuffle_hash"), join_keys
    )
    return joined.withColumns(
        {
            name: F.when(F.col(f"_has_{name}"), F.col(f"_new_{name}")).otherwise(
                F.col(name)
            )
            for name in _SEQUENCE_COLUMNS
        }
    )


def _recompute_purchase_seq(
    merged: DataFrame, changed_keys: DataFrame, is_recent: Column
) -> DataFrame:
    """Recompute ``purchase_seq`` and return the orders whose value changes.

    Orders before a customer's earliest changed date keep their sequence numbers. They are
    collapsed into one seed row holding the highest number, which offsets the running count.
    """

    def build_increments(customers: DataFrame, year_filter: Column) -> DataFrame:
        candidates = merged.where(
            year_filter & build_pruning_filter(customers, "customer_id")
        )
        is_affected = F.col("order_date") >= F.col("since")
        row = F.struct(*_ADDRESS, F.col("purchase_seq").alias(_HELD))
        return (
            null_safe_join(candidates, customers, ["customer_id"])
            .groupBy("customer_id", F.when(is_affected, row).alias("row"))
            .agg(
                F.max(F.when(is_affected, 1).otherwise(F.col("purchase_seq"))).alias(
                    "step"
                )
            )
            .select("customer_id", "step", "row.*")
        )

    customers = materialize(
        changed_keys.groupBy("customer_id").agg(F.min("order_date").alias("since"))
    )
    recent_increments = materialize(build_increments(customers, is_recent))
    is_seed = F.col(_ENTERS).isNull()
    unseeded_customers = null_safe_join(
        customers, recent_increments.where(is_seed), ["customer_id"], "left_anti"
    )
    increments = recent_increments.union(
        materialize(build_increments(materialize(unseeded_customers), ~is_recent))
    )
    numbered = with_running_aggregates(
        increments, ["customer_id"], order_sort_key(), purchase_seq=(F.sum, "step")
    )
    return _select_changed_values(numbered.where(~is_seed), "purchase_seq")


def _recompute_moving_average(
    merged: DataFrame, changed_keys: DataFrame, is_recent: Column
) -> DataFrame:
    """Recompute ``moving_avg_days`` and return the orders whose value changes."""
    carrier_orders = merged.where(build_pruning_filter(changed_keys, "carrier_id"))
    daily_counts = materialize(
        _count_daily_orders(carrier_orders.where(is_recent), changed_keys)
    )
    needs_lookback = F.col("touched") & (F.col("before") < MOVING_AVERAGE_ORDERS)
    older_orders = merged.where(
        ~is_recent
        & build_pruning_filter(
            _add_cumulative_counts(daily_counts).where(needs_lookback), "carrier_id"
        )
    )
    affected_days = materialize(
        _find_affected_days(
            daily_counts.union(_count_daily_orders(older_orders, changed_keys.limit(0)))
        )
    )
    pruning_filter = build_pruning_filter(
        with_order_year(affected_days), ORDER_YEAR
    ) & build_range_filter(affected_days, "order_date")
    old_value = F.col("moving_avg_days").alias(_HELD)
    window_orders = null_safe_join(
        carrier_orders.where(pruning_filter), affected_days, _CARRIER_DAY_KEY
    ).select(*_ADDRESS, "carrier_id", "delivered_date", "reaverage", old_value)
    recomputed = with_moving_avg_delivery(materialize(window_orders))
    return _select_changed_values(recomputed.where("reaverage"), "moving_avg_days")


def _select_changed_values(recomputed: DataFrame, col_name: str) -> DataFrame:
    """Select new values of ``col_name``, with a flag to distinguish a new null from no change."""
    is_changed = F.col(_ENTERS) | ~F.col(col_name).eqNullSafe(F.col(_HELD))
    update_cols = [
        F.col(col_name).alias(f"_new_{col_name}"),
        F.lit(True).alias(f"_has_{col_name}"),
    ]
    return with_order_year(recomputed.where(is_changed)).select(
        "order_id", _ENTERS, ORDER_YEAR, *update_cols
    )


def _count_daily_orders(orders: DataFrame, changed_keys: DataFrame) -> DataFrame:
    """Count ``orders`` per carrier and day, flagging days in ``changed_keys`` as ``touched``."""
    unit_counts = orders.select(
        *_CARRIER_DAY_KEY, F.lit(1).alias("orders"), F.lit(False).alias("touched")
    )
    return (
        unit_counts.union(changed_keys.select(*_CARRIER_DAY_KEY, F.lit(0), F.lit(True)))
        .groupBy(*_CARRIER_DAY_KEY)
        .agg(F.sum("orders").alias("orders"), F.max("touched").alias("touched"))
    )


def _add_cumulative_counts(daily_counts: DataFrame) -> DataFrame:
    """Add each carrier's cumulative order count ``before`` and ``through`` each day."""
    running_total = F.sum("orders").over(
        Window.partitionBy("carrier_id").orderBy("order_date")
    )
    return daily_counts.withColumns(
        {"through": running_total, "before": running_total - F.col("orders")}
    )


def _find_affected_days(daily_counts: DataFrame) -> DataFrame:
    """Return the carrier days within one moving-average window of a changed order.

    ``reaverage`` is true on and after the changed day, where the averages may change. It is
    false for the preceding days, whose orders are needed only as lookback for the windows.
    """
    cumulative_counts = _add_cumulative_counts(daily_counts)
    asc_window = Window.partitionBy("carrier_id").orderBy("order_date")
    desc_window = Window.partitionBy("carrier_id").orderBy(F.desc("order_date"))
    has_change = F.col("touched")
    orders_since_change = F.col("before") - F.max(
        F.when(has_change, F.col("through"))
    ).over(asc_window)
    orders_until_change = F.min(F.when(has_change, F.col("before"))).over(
        desc_window
    ) - F.col("through")
    flagged = cumulative_counts.select(
        *_CARRIER_DAY_KEY,
        (orders_since_change < MOVING_AVERAGE_ORDERS)
        .eqNullSafe(True)
        .alias("reaverage"),
        (orders_until_change < MOVING_AVERAGE_ORDERS).alias("leads_in"),
    )
    return flagged.where(F.col("reaverage") | F.col("leads_in")).drop("leads_in")


def run_fact_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Merge the next batch into the fact table, with the same result as a full rebuild.

    ``output_dir`` may be a warehouse. If it has no fact table, one is first built from staging.
    ``compact`` compacts the table after the merge, which pays off if many reports will read it.
    """
    validate_input_schemas(spark, data_dir, "staging_batch")
    warehouse_dir = resolve_output_folder(spark, output_dir)
    ensure_fact(spark, data_dir, warehouse_dir)
    fact = with_lineage_columns(fact_table(spark, warehouse_dir))
    merge_load(fact, read_input(spark, data_dir, "staging_batch"))
    if compact:
        fact.compact()
    return fact.read().select(
        "order_id",
        F.col("from_batch").isNotNull().alias("from_batch"),
        "customer_id",
        "carrier_id",
        "order_date",
        "sales_amount",
        "actual_days",
        *_SEQUENCE_COLUMNS,
    )
