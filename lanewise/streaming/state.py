"""Helpers for streams that track keys in Spark's state store instead of scanning their tables.

State comes from a plain streaming aggregation, so hot keys are partially aggregated within each
task and the cost of a micro-batch does not grow with history. Each row is tagged with the timestamp
of its micro-batch, which identifies the new data in a state entry and locates its older stored rows.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.operators.relational import build_pruning_filter, null_safe_join
from lanewise.sources.scratch import materialize, scratch_scope
from lanewise.sources.tables import StoredTable
from lanewise.sources.versions import VersionCache
from lanewise.streaming.feed import TriggerConfig, run_streams

BATCH_MARK_COLUMN = "batch_mark"

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def batch_mark() -> Column:
    """Return the micro-batch timestamp, which is unchanged if the batch is replayed on restart."""
    return F.unix_micros(F.current_timestamp()).alias(BATCH_MARK_COLUMN)


def for_each_update_batch(
    stream_df: DataFrame,
    folder: str,
    trigger: TriggerConfig,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` with each micro-batch's updated rows and the table version to write.

    After a restart, the last micro-batch may be replayed with the same rows and the same version.
    """
    version_cache = VersionCache()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(), version_cache.in_use():
            # Materialize even if the tables already have this version: reading the batch commits state.
            # Use the caller's session, because adaptive query execution is off in the stream's own.
            process_batch(materialize(batch_df, stream_df.sparkSession), batch_id + 1)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(write_batch)
    with _use_rocksdb_state_store(stream_df.sparkSession):
        run_streams({f"{folder}/checkpoint": writer}, trigger)


def lookup_stored_rows(table: StoredTable, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the stored rows that match ``keys_df`` on ``key``, searching only its ``earlier_batches``."""
    keys_df = keys_df.select(key, F.explode("earlier_batches").alias(BATCH_MARK_COLUMN))
    if keys_df.isEmpty():
        return table.read(as_of=0)
    pruned_df = table.read().where(
        build_pruning_filter(keys_df, BATCH_MARK_COLUMN)
        & build_pruning_filter(keys_df, key)
    )
    return materialize(
        null_safe_join(pruned_df, keys_df, [key, BATCH_MARK_COLUMN], "left_semi")
    )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB so that state can exceed memory, unless a state store provider is already set."""
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
