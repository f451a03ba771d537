"""Read input tables as streams and run streaming queries until they terminate."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from lanewise.sources.filesystem import escape_glob
from lanewise.sources.inputs import input_path
from lanewise.sources.schemas import INPUTS


class TriggerConfig(NamedTuple):
    """Trigger settings for a streaming query.

    Without an ``interval``, the query processes the available files and stops. With one, such as
    ``"5 minutes"``, it keeps polling for new files. ``max_bytes`` limits the micro-batch size.
    """

    interval: str | None = None
    max_bytes: int = 256 * 2**30


AVAILABLE_NOW = TriggerConfig()


def read_input_stream(
    spark: SparkSession, data_dir: str, table: str, trigger: TriggerConfig
) -> DataFrame:
    """Stream an input table with its declared schema, processing each file once."""
    # The file source rejects a path to a single file, but accepts a glob that matches only it.
    pattern = input_path(escape_glob(data_dir), f"{{{table}}}")
    reader = spark.readStream.schema(INPUTS[table]).option(
        "maxBytesPerTrigger", trigger.max_bytes
    )
    # By default, Spark ignores files modified more than a week before the newest file seen.
    return reader.option("maxFileAge", "36500d").parquet(pattern)


def run_streams(writers: dict[str, DataStreamWriter], trigger: TriggerConfig) -> None:
    """Run ``writers``, keyed by checkpoint location, concurrently until all finish or one fails."""
    trigger_args = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    active_queries = []
    try:
        for checkpoint, writer in writers.items():
            active_queries.append(
                writer.trigger(**trigger_args).start(checkpointLocation=checkpoint)
            )
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
