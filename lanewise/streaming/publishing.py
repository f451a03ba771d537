"""Incremental report maintenance: store each micro-batch, update the totals, publish the report."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from lanewise.operators.changes import IncrementalTotals
from lanewise.sources.tables import StoredTable
from lanewise.streaming.feed import TriggerConfig
from lanewise.streaming.state import for_each_update_batch


def maintain_report(
    stream_df: DataFrame,
    folder: str,
    trigger: TriggerConfig,
    store: Callable[[DataFrame, int], None],
    totals: IncrementalTotals,
    report: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Maintain the ``report`` table in ``folder`` and return its rows once the stream ends.

    For each micro-batch, ``store`` writes a new version of the source table of ``totals``, the
    totals are updated incrementally, and ``report`` transforms them into the published rows. All
    three tables record the micro-batch's version, so a restart reruns only the unfinished steps.
    """
    schema = report(totals.table.read()).schema
    report_table = StoredTable(stream_df.sparkSession, f"{folder}/report", schema)

    def process_batch(batch_df: DataFrame, version: int) -> None:
        store(batch_df, version)
        totals.catch_up()
        report_table.replace(report(totals.table.read()), version)

    for_each_update_batch(stream_df, folder, trigger, process_batch)
    return report_table.read()
