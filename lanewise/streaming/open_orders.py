"""Streaming table of open (in-transit) orders.

Closed orders are deleted from the table but must stay in state, or an older record could reopen
them. Spark's state store holds the latest record of every order; the table holds only open orders.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.shipments import is_cancelled
from lanewise.operators.cleaning import fill_missing_status, get_valid_records
from lanewise.sources import schemas
from lanewise.sources.scratch import resolve_output_folder
from lanewise.sources.tables import StoredTable
from lanewise.streaming.feed import AVAILABLE_NOW, TriggerConfig, read_input_stream
from lanewise.streaming.state import for_each_update_batch

OPEN_ORDERS_SCHEMA = schemas.build_schema(
    order_id=schemas.TEXT,
    carrier_id=schemas.TEXT,
    order_date=schemas.DATE,
    promised_date=schemas.DATE,
    sales_amount=schemas.MONEY,
    status=schemas.TEXT,
    records=schemas.LONG,
)


def get_latest_records(staging_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return each order's last received valid record, with an ``is_open`` flag and ``records`` count."""

    def add_arrival_key(
        df: DataFrame, priority: int, sequence_column: str
    ) -> DataFrame:
        tie_breakers = [
            F.lit(priority).alias("feed"),
            F.col(sequence_column).alias("position"),
        ]
        arrival_key = F.struct("received_at", *tie_breakers)
        return df.select(arrival_key.alias("arrival"), *schemas.RECORD.names)

    records_df = add_arrival_key(staging_df, 0, "ingest_seq").unionByName(
        add_arrival_key(batch_df, 1, "batch_seq")
    )
    is_open = F.col("delivered_date").isNull() & ~is_cancelled()
    value_columns = [
        name for name in OPEN_ORDERS_SCHEMA.names if name not in ("order_id", "records")
    ]
    return (
        fill_missing_status(get_valid_records(records_df.dropna(subset="order_id")))
        .groupBy("order_id")
        .agg(
            F.max_by(
                F.struct(is_open.alias("is_open"), *value_columns), "arrival"
            ).alias("current"),
            F.count("*").alias("records"),
        )
        .select("order_id", "current.*", "records")
    )


def apply_order_states(table: StoredTable, states: DataFrame, version: int) -> None:
    """Insert, update or delete the row of each order that has received a record."""
    delete_keys_df = states.where(F.col("records") > 1).select("order_id")
    table.apply(states.where("is_open"), delete_keys_df, version)


def run_stream_open_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track in-transit orders across both input streams until they are delivered or cancelled."""
    folder = f"{resolve_output_folder(spark, output_dir)}/live_open_orders"
    table = StoredTable(spark, f"{folder}/report", OPEN_ORDERS_SCHEMA, ["order_id"])
    states = get_latest_records(
        read_input_stream(spark, data_dir, "staging_shipments", trigger),
        read_input_stream(spark, data_dir, "staging_batch", trigger),
    )
    for_each_update_batch(states, folder, trigger, partial(apply_order_states, table))
    return table.read()
