"""Streaming deduplication and upserts for the order fact table.

The state store holds the record selected for each order (the ``winner``), so a micro-batch can
detect changes without scanning the table. It also holds the record selected in the order's first
micro-batch, which is nearly always the one that a later update supersedes. The superseded record is
looked up only for orders that appear in three or more micro-batches, and only among the rows
written by those micro-batches.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.operators import cleaning
from lanewise.sources import schemas
from lanewise.sources.scratch import resolve_output_folder
from lanewise.sources.tables import StoredTable
from lanewise.streaming.feed import AVAILABLE_NOW, TriggerConfig, read_input_stream
from lanewise.streaming.state import (
    BATCH_MARK_COLUMN,
    batch_mark,
    for_each_update_batch,
    lookup_stored_rows,
)

_PRECEDENCE_COLUMNS = ("order_date", "ingest_seq")


def orders_table(spark: SparkSession, folder: str, *columns: str) -> StoredTable:
    """Return a stream's orders table, with ``columns`` plus the columns needed for deduplication."""
    column_types = schemas.column_types(schemas.TRACED_FACT) | schemas.column_types(
        schemas.CUSTOMER
    )
    selected_types = {
        name: column_types[name]
        for name in ("order_id", *_PRECEDENCE_COLUMNS, *columns)
    }
    schema = schemas.build_schema(**selected_types, **{BATCH_MARK_COLUMN: schemas.LONG})
    return StoredTable(spark, f"{folder}/orders", schema, ["order_id"])


def deduplicate_order_stream(records_df: DataFrame, orders: StoredTable) -> DataFrame:
    """Deduplicate raw records, emitting an order's earliest valid record when it is new or changes.

    Each row also has ``earlier_batches``, the previous micro-batches that contained the order, and
    ``first``, the record selected in the first micro-batch that contained it.
    """
    records_df = cleaning.derive_columns(
        cleaning.fill_missing_status(cleaning.get_valid_records(records_df))
    )
    value_columns = [
        name for name in orders.schema.names[1:] if name in records_df.columns
    ]
    return (
        records_df.select("order_id", *value_columns, batch_mark())
        .groupBy("order_id")
        .agg(
            F.min(F.struct(*value_columns, BATCH_MARK_COLUMN)).alias("winner"),
            F.min(F.struct(BATCH_MARK_COLUMN, *value_columns)).alias("first"),
            F.array_remove(F.collect_set(BATCH_MARK_COLUMN), batch_mark()).alias(
                "earlier_batches"
            ),
        )
        .select("order_id", "winner.*", "first", "earlier_batches")
        .where(F.col(BATCH_MARK_COLUMN) == batch_mark())
    )


def upsert_orders(orders: StoredTable, winners: DataFrame, version: int) -> None:
    """Upsert rows from :func:`deduplicate_order_stream`, retracting the full rows they supersede."""
    if orders.has_reached(version):
        return
    first_batch_df = winners.where(F.size("earlier_batches") == 1).select(
        "order_id", "first.*"
    )
    if set(orders.schema.names) <= set(first_batch_df.columns):
        stored_df = lookup_stored_rows(
            orders, winners.where(F.size("earlier_batches") > 1), "order_id"
        )
        superseded_df = stored_df.unionByName(first_batch_df)
    else:
        # The state lacks the columns added after deduplication, so read the rows from the table.
        superseded_df = lookup_stored_rows(orders, winners, "order_id")
    orders.apply(winners, superseded_df, version)


def _upsert_by_key(orders: StoredTable, winners: DataFrame, version: int) -> None:
    orders.upsert(winners, F.size("earlier_batches") > 0, version)


def run_stream_fact_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the order fact table, replacing an order when an earlier-dated duplicate arrives."""
    folder = f"{resolve_output_folder(spark, output_dir)}/live_fact"
    fact_table = orders_table(spark, folder, *schemas.TRACED_FACT.names)
    winners = deduplicate_order_stream(
        read_input_stream(spark, data_dir, "staging_shipments", trigger), fact_table
    )
    for_each_update_batch(
        winners.drop("first"), folder, trigger, partial(_upsert_by_key, fact_table)
    )
    return fact_table.read().select(
        "order_id",
        "ingest_seq",
        "customer_id",
        "product_id",
        "carrier_id",
        "dest_region",
        "order_date",
        "status",
        "sales_amount",
        "actual_days",
        "promised_days",
        "margin",
        "sla_flag",
    )
