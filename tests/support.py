"""Shared test helpers for building small inputs and comparing results."""

import json
import math
import random
import uuid
from collections.abc import Callable, Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from lanewise import catalog
from lanewise.operators.cleaning import clean_orders
from lanewise.sources import schemas, versions


def day(text: str, offset_days: int = 0) -> date:
    """Parse an ISO date and shift it by ``offset_days``."""
    return date.fromisoformat(text) + timedelta(days=offset_days)


def record(
    order_id: str | None, ordered: str = "2025-03-03", took: int | None = 3, **values
) -> dict:
    """Build a raw order record promised in three days and delivered in ``took`` days."""
    return {
        "order_id": order_id,
        "customer_id": "C1",
        "product_id": "P1",
        "carrier_id": "K1",
        "dest_region": "North",
        "sales_amount": 100,
        "shipping_cost": 10,
        "product_cost": 60,
        "order_date": ordered,
        "promised_date": str(day(ordered, 3)),
        "delivered_date": None if took is None else str(day(ordered, took)),
        "status": "En Ruta" if took is None else "Entregado",
        "received_at": datetime.fromisoformat(ordered) + timedelta(days=5),
    } | values


def add_sequence_numbers(
    records: Iterable[dict], seq_col: str = "ingest_seq"
) -> list[dict]:
    """Add an ingestion sequence number to each record, in input order."""
    return [{seq_col: 10 * index, **values} for index, values in enumerate(records, 1)]


def make_arrow_table(rows: Iterable[Mapping | tuple], schema: StructType) -> pa.Table:
    """Build an Arrow table from mappings or tuples. Decimal values may be numbers or strings."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    decimal_cols = {
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    }
    typed_records = [
        {
            k: Decimal(str(v)) if k in decimal_cols and v is not None else v
            for k, v in row.items()
        }
        for row in records
    ]
    return pa.Table.from_pylist(typed_records, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, rows: Iterable[Mapping | tuple], schema: StructType
) -> DataFrame:
    """Build a DataFrame from mappings or tuples."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def staging(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    """Build a staging DataFrame from raw records, sequenced in input order."""
    return make_dataframe(spark, add_sequence_numbers(records), schemas.STAGING)


def batch(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    """Build a batch DataFrame from raw records, sequenced in input order."""
    return make_dataframe(
        spark, add_sequence_numbers(records, "batch_seq"), schemas.BATCH
    )


def orders(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    """Build a DataFrame of cleaned orders from raw records."""
    return clean_orders(staging(spark, records))


def write_inputs(folder: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write the input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.INPUTS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def fail_after_write(monkeypatch, count: int) -> None:
    """Make the job fail right after its ``count``-th table write has been published."""
    original_publish = versions.publish
    published_folders = []

    def publish_then_fail(writer, folder):
        original_publish(writer, folder)
        published_folders.append(folder)
        if len(published_folders) == count:
            raise RuntimeError("stopped by the test")

    monkeypatch.setattr(versions, "publish", publish_then_fail)


def rows_read(spark: SparkSession, folder: Path, action: Callable[[], object]) -> int:
    """Count the rows ``action`` reads from files, using an event log written to ``folder``."""
    tasks = collect_task_metrics(spark, folder, action)
    return sum(task["Input Metrics"]["Records Read"] for task in tasks)


def measure_shuffle_bytes(
    spark: SparkSession, folder: Path, action: Callable[[], object]
) -> int:
    """Return the total shuffle bytes written by ``action``."""
    tasks = collect_task_metrics(spark, folder, action)
    return sum(task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks)


def make_incompressible_text(seed: int, size: int = 2_000) -> str:
    """Generate random text that resists compression, so shuffling it shows up in the metrics."""
    return random.Random(seed).randbytes(size // 2).hex()


def collect_task_metrics(
    spark: SparkSession, folder: Path, action: Callable[[], object]
) -> list[dict]:
    """Run ``action`` and return its per-task metrics, using an event log written to ``folder``."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    log_name = uuid.uuid4().hex
    conf = context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / log_name).read_bytes().splitlines())
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


def query_with_fact(data_dir: str, statement: str) -> pa.Table:
    """Run a statement in DuckDB against the input tables and cleaned orders of ``data_dir``."""
    return run_sql(data_dir, catalog.with_shared_ctes(statement))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in schemas.INPUTS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(name)
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples, sorted by every column with floating-point columns last."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def index_by_key(table: DataFrame | pa.Table, *key_cols: str) -> dict:
    """Index rows by their key, which must be unique. Composite keys are tuples."""
    rows = (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()
    index = {
        tuple(r[k] for k in key_cols) if len(key_cols) > 1 else r[key_cols[0]]: r
        for r in rows
    }
    assert len(index) == len(rows), f"{key_cols} is not unique"
    return index


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names and rows, ignoring row order, within floating-point tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for got, wanted in zip(to_sorted_rows(actual), to_sorted_rows(expected)):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"\n{got} !=\n{wanted}"


def assert_matches_sql(result: DataFrame, job: str, data_dir: str) -> None:
    """Assert that rows and column types match the job's reference SQL run on ``data_dir``."""
    actual = result.toArrow()
    expected = run_sql(data_dir, catalog.jobs()[job].plain_sql())
    assert_same_rows(actual, expected)
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema} != {expected.schema}"


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return got == wanted
