"""Streaming join of support tickets to their orders, regardless of arrival order.

The state store has one entry per ticket, used for deduplication, and one per order id. An order's
entry holds its current record and the micro-batches in which its tickets arrived. A new ticket also
updates its order's entry, so both are emitted in the same micro-batch and can be joined there.
Stored tickets are read only when an order arrives, or is replaced, after its tickets.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.shipments import sla_flag
from lanewise.operators.cleaning import get_valid_records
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

_TICKET_COLUMNS = ("ticket_id", "order_id", "support_cost", "opened_at")

MATCHED_TICKETS_SCHEMA = schemas.build_schema(
    **{name: schemas.TICKETS[name].dataType for name in _TICKET_COLUMNS},
    **{BATCH_MARK_COLUMN: schemas.LONG},
    matched=schemas.BOOLEAN,
    carrier_id=schemas.TEXT,
    dest_region=schemas.TEXT,
    sla_flag=schemas.TEXT,
    days_past_promise=schemas.INT,
)


def get_updated_entries(records_df: DataFrame, tickets_df: DataFrame) -> DataFrame:
    """Aggregate both streams into ticket and order state entries; orders have a null ``ticket_id``."""
    order_columns = (
        "carrier_id",
        "dest_region",
        "promised_date",
        sla_flag().alias("sla_flag"),
    )
    order_struct = F.struct("order_date", "ingest_seq", batch_mark(), *order_columns)
    ticket_struct = F.struct(batch_mark(), "support_cost", "opened_at")
    orders_df = get_valid_records(records_df.dropna(subset="order_id"))
    # Emit each ticket twice so that it updates both its own state entry and its order's.
    exploded_ticket_id = F.explode(F.array("ticket_id", F.lit(None))).alias("ticket_id")
    events_df = orders_df.select("order_id", order_struct.alias("order")).unionByName(
        tickets_df.select(
            "order_id", exploded_ticket_id, ticket_struct.alias("ticket")
        ),
        allowMissingColumns=True,
    )
    return events_df.groupBy("order_id", "ticket_id").agg(
        F.min("order").alias("order"),
        F.min("ticket").alias("ticket"),
        F.array_remove(
            F.collect_set(f"ticket.{BATCH_MARK_COLUMN}"), batch_mark()
        ).alias("earlier_batches"),
        batch_mark().alias("this_batch"),
    )


def match_tickets(table: StoredTable, entries: DataFrame, version: int) -> None:
    """Insert new tickets and update the stored tickets whose order is new or has been replaced."""
    is_order = F.col("ticket_id").isNull()
    current_batch = F.col("this_batch")
    new_tickets_df = entries.where(
        ~is_order & (F.col(f"ticket.{BATCH_MARK_COLUMN}") == current_batch)
    )
    changed_orders_df = entries.where(
        is_order & (F.col(f"order.{BATCH_MARK_COLUMN}") == current_batch)
    )
    stale_df = lookup_stored_rows(table, changed_orders_df, "order_id").select(
        *_TICKET_COLUMNS, BATCH_MARK_COLUMN
    )
    enriched_df = (
        stale_df.unionByName(new_tickets_df.select("ticket_id", "order_id", "ticket.*"))
        .join(entries.where(is_order).select("order_id", "order"), "order_id", "left")
        .select(
            *stale_df.columns,
            F.col("order").isNotNull().alias("matched"),
            "order.carrier_id",
            "order.dest_region",
            "order.sla_flag",
            F.datediff("opened_at", "order.promised_date").alias("days_past_promise"),
        )
    )
    table.apply(enriched_df, stale_df.select("ticket_id"), version)


def run_stream_ticket_matching(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Join tickets to orders as both arrive, attributing support costs to carriers and regions."""
    folder = f"{resolve_output_folder(spark, output_dir)}/live_tickets"
    table = StoredTable(
        spark, f"{folder}/report", MATCHED_TICKETS_SCHEMA, ["ticket_id"]
    )
    streams = (
        read_input_stream(spark, data_dir, name, trigger)
        for name in ("staging_shipments", "support_tickets")
    )
    for_each_update_batch(
        get_updated_entries(*streams), folder, trigger, partial(match_tickets, table)
    )
    return table.read().drop("opened_at", BATCH_MARK_COLUMN)
