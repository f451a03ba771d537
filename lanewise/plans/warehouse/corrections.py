"""Batch corrections to the fact table and incremental updates to the monthly summary."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.arithmetic import coalesce_zero
from lanewise.operators import changes, cleaning
from lanewise.operators.relational import first_per_group
from lanewise.plans.warehouse.build import ensure_fact
from lanewise.plans.warehouse.merge import replace_orders, with_lineage_columns
from lanewise.sources import schemas
from lanewise.sources.concurrency import run_concurrently
from lanewise.sources.inputs import validate_input_schemas, read_input
from lanewise.sources.scratch import resolve_output_folder, scratch_scope
from lanewise.sources.tables import StoredTable, store
from lanewise.sources.warehouse import fact_table

# The columns needed to retract an order from the monthly summary later.
BOOKED_ORDERS_SCHEMA = schemas.build_schema(
    order_id=schemas.TEXT,
    order_date=schemas.DATE,
    sales_amount=schemas.MONEY,
    margin=schemas.MARGIN,
)


@scratch_scope()
def apply_corrections(fact: StoredTable, batch: DataFrame) -> None:
    """Upsert the latest valid record per order from ``batch``. Nulls overwrite stored values.

    ``action`` records whether the order was 'updated' or 'inserted' since the last full build.
    Purchase sequences and moving averages are recomputed. Replaying a batch writes nothing.
    """
    fact = with_lineage_columns(fact)
    compare_cols = [*schemas.RECORD.names, "action"]
    latest = first_per_group(
        cleaning.get_valid_records(batch), ["order_id"], [F.desc("batch_seq")]
    )
    updates = changes.with_previous_row(
        fact, cleaning.derive_columns(cleaning.fill_missing_status(latest))
    )
    updates = updates.withColumn("action", changes.upsert_action())
    replace_orders(
        fact, updates.where(F.struct(*compare_cols) != changes.previous(*compare_cols))
    )


def correct_warehouse(warehouse_dir: str, batch: DataFrame) -> None:
    """Apply ``batch`` to the warehouse's fact table and quarantine its invalid records."""
    spark = batch.sparkSession
    rejected = cleaning.rejected_records(batch)
    write_quarantine = partial(store, rejected, f"{warehouse_dir}/batch_quarantine")
    correct_fact = partial(apply_corrections, fact_table(spark, warehouse_dir), batch)
    run_concurrently(spark, [write_quarantine, correct_fact])


def monthly_totals_table(orders: StoredTable, path: str) -> changes.IncrementalTotals:
    """Return the incrementally maintained monthly summary of ``orders``."""
    group_keys = {"year": F.year("order_date"), "month": F.month("order_date")}
    total_cols = ["sales_sum", "margin_sum", "margin_count", "order_id_count"]
    return changes.IncrementalTotals(orders, path, group_keys, total_cols)


def upsert_booked_orders(orders: StoredTable, batch: DataFrame) -> None:
    """Upsert batch orders that are new or predate the stored row. Skip the write if none do."""
    incoming = cleaning.clean_orders(batch, "batch_seq").select(*orders.schema.names)
    upserts = changes.with_previous_row(orders, incoming).where(
        changes.is_new_key() | (F.col("order_date") < F.col("previous.order_date"))
    )
    if not upserts.isEmpty():
        changes.upsert(orders, upserts)


def compare_summary_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Join two versions of the monthly summary on year and month for comparison."""

    def select_metrics(summary: DataFrame, suffix: str) -> DataFrame:
        return summary.select(
            "year",
            "month",
            F.col("sales_sum").alias(f"sales{suffix}"),
            F.col("margin_sum").alias(f"margin{suffix}"),
            F.col("order_id_count").alias(f"order_count{suffix}"),
        )

    joined = select_metrics(before, "_before").join(
        select_metrics(after, ""), ["year", "month"], "full"
    )
    return joined.withColumns(
        {name: coalesce_zero(name) for name in ("order_count_before", "order_count")}
    )


def run_fact_correction_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the next batch into the fact table as corrections.

    ``output_dir`` may be a warehouse, whose reports then reflect the corrections. If it has no
    fact table, one is first built from staging. Invalid records are written to the
    ``batch_quarantine`` table, which gets a new version on each run.
    """
    validate_input_schemas(spark, data_dir, "staging_batch")
    warehouse_dir = resolve_output_folder(spark, output_dir)
    ensure_fact(spark, data_dir, warehouse_dir)
    correct_warehouse(warehouse_dir, read_input(spark, data_dir, "staging_batch"))
    corrected = with_lineage_columns(fact_table(spark, warehouse_dir)).read()
    return corrected.select(
        "order_id",
        changes.stored_action(),
        "customer_id",
        "carrier_id",
        *schemas.DATE_COLUMNS,
        "status",
        "sales_amount",
        "margin",
        "sla_flag",
    )


def run_monthly_summary_restatement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since_version: int = 1,
) -> DataFrame:
    """Update the monthly summary with the next batch and return a before/after comparison.

    The baseline is version ``since_version`` of the summary, by default the first.
    """
    validate_input_schemas(spark, data_dir, "staging_batch")
    base_dir = resolve_output_folder(spark, output_dir)
    orders = StoredTable(
        spark, f"{base_dir}/booked_orders", BOOKED_ORDERS_SCHEMA, ["order_id"]
    )
    summary = monthly_totals_table(orders, f"{base_dir}/monthly_summary")
    if not orders.version():
        validate_input_schemas(spark, data_dir, "staging_shipments")
        orders.replace(
            cleaning.clean_orders(read_input(spark, data_dir, "staging_shipments"))
        )
    summary.catch_up()

    upsert_booked_orders(orders, read_input(spark, data_dir, "staging_batch"))
    summary.catch_up()
    return compare_summary_versions(
        summary.table.read(as_of=since_version), summary.table.read()
    )
