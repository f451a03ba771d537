"""Test that streams converge to the batch result regardless of ordering, batching and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lanewise import catalog
from lanewise.sources import schemas
from lanewise.streaming import figures, open_orders, trend
from lanewise.streaming.feed import TriggerConfig
from tests.support import (
    make_arrow_table,
    day,
    add_sequence_numbers,
    record,
    to_sorted_rows,
    fail_after_write,
)

STREAMING_JOBS = {
    name: job
    for name, job in catalog.jobs().items()
    if job.package.endswith("streaming")
}
STREAMING_SOURCE_TABLES = ("staging_shipments", "staging_batch", "support_tickets")
ONE_FILE_PER_BATCH = TriggerConfig(max_bytes=1)


class StreamingInputDir:
    """A streaming input directory whose tables are appended to one Parquet file at a time."""

    def __init__(self, base_dir: Path, **tables):
        self.folder = str(base_dir / "in")
        self.output = str(base_dir / "out")
        for name in schemas.INPUTS:
            Path(self.folder, f"{name}.parquet").mkdir(parents=True)
        self.receive(
            **{
                name: tables.get(name, [])
                for name in schemas.INPUTS
                if name not in STREAMING_SOURCE_TABLES
            }
        )

    def receive(self, **tables) -> None:
        for name, rows in tables.items():
            table_dir = Path(self.folder, f"{name}.parquet")
            file = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
            pq.write_table(make_arrow_table(rows, schemas.INPUTS[name]), file)


@pytest.mark.parametrize("writes", [2, 3])
def test_scorecard_retracts_superseded_duplicate_after_restart(
    spark, tmp_path, monkeypatch, writes
):
    source = StreamingInputDir(
        tmp_path, carrier_master=[("K1", "First", 3), ("K2", "Second", 3)]
    )
    original, earlier_duplicate = add_sequence_numbers(
        [record("A", took=9), record("A", "2025-01-02", carrier_id="K2")]
    )

    def run_scorecard():
        return to_sorted_rows(
            figures.run_stream_carrier_scorecard(spark, source.folder, source.output)
        )

    source.receive(staging_shipments=[original])
    assert run_scorecard() == [("First", 1, 1, 0, 1, 0.0, 100)]
    source.receive(staging_shipments=[earlier_duplicate])
    fail_after_write(monkeypatch, writes)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run_scorecard()
    assert run_scorecard() == [("Second", 1, 1, 1, 0, 1.0, 100)]


def test_monthly_margin_is_null_after_its_only_value_is_retracted(spark, tmp_path):
    source = StreamingInputDir(tmp_path)
    *march_records, backdated_record = add_sequence_numbers(
        [record("A"), record("B", product_cost=None), record("A", "2023-12-31")]
    )
    source.receive(staging_shipments=march_records)
    figures.run_stream_sales_ytd(spark, source.folder, source.output)
    source.receive(
        staging_shipments=[backdated_record],
        customer_master=[("C1", "Known", "North", 1)],
    )
    result_df = figures.run_stream_sales_ytd(spark, source.folder, source.output)
    assert to_sorted_rows(result_df) == [(None, day("2025-03-01"), 100, 100, None)]


def test_moving_average_window_refills_with_older_order_after_retraction(
    spark, tmp_path
):
    source = StreamingInputDir(tmp_path)
    same_day_records = [record(f"O{n:02}", took=33 if n == 0 else 3) for n in range(31)]
    *initial_records, reassigned_record = add_sequence_numbers(
        [*same_day_records, record("O30", "2025-03-01", carrier_id="K2")]
    )

    def run_moving_average():
        result_df = trend.run_stream_carrier_moving_average(
            spark, source.folder, source.output
        )
        return to_sorted_rows(
            result_df.select("carrier_id", "window_orders", "moving_avg_days")
        )

    source.receive(staging_shipments=initial_records)
    assert run_moving_average() == [("K1", 30, 3.0)]
    source.receive(staging_shipments=[reassigned_record])
    assert run_moving_average() == [("K1", 30, 4.0), ("K2", 1, 3.0)]


def test_stale_record_does_not_reopen_closed_order(spark, tmp_path):
    source = StreamingInputDir(tmp_path)
    open_a, open_b, stale_record = add_sequence_numbers(
        record(order_id, took=None) for order_id in "ABA"
    )

    def run_open_orders():
        result_df = open_orders.run_stream_open_orders(
            spark, source.folder, source.output
        )
        return to_sorted_rows(result_df.select("order_id", "records"))

    source.receive(staging_shipments=[open_a, open_b])
    assert run_open_orders() == [("A", 1), ("B", 1)]
    source.receive(
        staging_batch=add_sequence_numbers(
            [record("A"), record("B", took=None)], "batch_seq"
        )
    )
    assert run_open_orders() == [("B", 2)]
    source.receive(staging_shipments=[stale_record])
    assert run_open_orders() == [("B", 2)]


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    source = StreamingInputDir(tmp_path)
    assert STREAMING_JOBS[name].run(spark, source.folder, source.output).collect() == []
