"""Tests for versioned tables, CSV I/O and scratch storage."""

import random
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.csv
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from lanewise.sources import schemas, scratch, versions
from lanewise.sources.csv_files import read_csv, write_csv
from lanewise.sources.star_csv import read_staging, read_star_csv
from lanewise.sources.tables import StoredTable
from tests.support import assert_same_rows, day, make_dataframe, to_sorted_rows

KEY_VALUE_SCHEMA = schemas.build_schema(key=schemas.TEXT, value=schemas.INT)


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    """Return a table with three versions: a snapshot, an upsert and a delete."""
    stored_table = StoredTable(
        spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA, ["key"]
    )
    stored_table.replace(make_dataframe(spark, [("a", 1), (None, 2)], KEY_VALUE_SCHEMA))
    updates_df = make_dataframe(spark, [(None, 3), ("b", 4)], KEY_VALUE_SCHEMA)
    stored_table.apply(updates_df, stored_table.lookup(updates_df))
    stored_table.apply(
        make_dataframe(spark, [], KEY_VALUE_SCHEMA),
        make_dataframe(spark, [("b", 4)], KEY_VALUE_SCHEMA),
    )
    return stored_table


def test_each_version_can_be_read(table):
    assert [to_sorted_rows(table.read(as_of=version)) for version in range(4)] == [
        [],
        [("a", 1), (None, 2)],
        [("a", 1), ("b", 4), (None, 3)],
        [("a", 1), (None, 3)],
    ]
    assert to_sorted_rows(table.changes(1, 2)) == [
        ("b", 4, 1),
        (None, 2, -1),
        (None, 3, 1),
    ]
    assert to_sorted_rows(table.changes(0, 3)) == [("a", 1, 1), (None, 3, 1)]


@pytest.mark.parametrize("wanted", ["0002-01-08", "1582-10-10", "9999-12-31"])
def test_lookup_matches_extreme_date_keys(spark, tmp_path, wanted):
    schema = schemas.build_schema(key=schemas.DATE)
    date_table = StoredTable(spark, str(tmp_path), schema, ["key"])
    date_table.replace(
        make_dataframe(spark, [(day(wanted),), (day("2025-01-01"),), (None,)], schema)
    )
    assert to_sorted_rows(
        date_table.lookup(make_dataframe(spark, [(day(wanted),)], schema))
    ) == [(day(wanted),)]


def test_version_is_written_only_once(spark, table):
    table.apply(make_dataframe(spark, [("again", 0)], KEY_VALUE_SCHEMA), version=3)
    table.replace(make_dataframe(spark, [("again", 0)], KEY_VALUE_SCHEMA), version=3)
    with pytest.raises(ValueError, match="past version 2"):
        table.replace(
            make_dataframe(spark, [("again", 0)], KEY_VALUE_SCHEMA), version=2
        )
    assert (table.version(), to_sorted_rows(table.read())) == (3, [("a", 1), (None, 3)])


def test_compaction_preserves_rows_and_supersedes_old_folders(spark, table):
    table.compact()
    assert (table.version(), to_sorted_rows(table.read())) == (3, [("a", 1), (None, 3)])
    superseded_folders = versions.list_superseded_folders(spark, table.path)
    assert len(superseded_folders) == 3
    assert not any(
        folder in file
        for folder in superseded_folders
        for file in table.read().inputFiles()
    )


def test_table_auto_compacts_at_max_changes(spark, table):
    replace(table, max_changes=3).apply(
        make_dataframe(spark, [("c", 5)], KEY_VALUE_SCHEMA)
    )
    assert [
        part.kind for part in versions.resolve_version_chain(spark, table.path)
    ] == [versions.SNAPSHOT]
    assert to_sorted_rows(table.read()) == [("a", 1), ("c", 5), (None, 3)]
    assert to_sorted_rows(table.changes(3, 4)) == [("c", 5, 1)]


def test_reading_expired_version_raises(spark, table):
    table.compact()
    Path(versions.list_superseded_folders(spark, table.path)[0], "_SUCCESS").unlink()
    assert to_sorted_rows(table.read()) == [("a", 1), (None, 3)]
    for version in (1, 2):
        with pytest.raises(FileNotFoundError, match=f"up to version {version}"):
            table.read(as_of=version)


def test_uncommitted_write_leaves_table_unchanged(spark, table):
    uncommitted_folder = versions.next_snapshot_folder(spark, table.path)
    writer = make_dataframe(spark, [("half", 0)], KEY_VALUE_SCHEMA).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        uncommitted_folder
    )
    assert to_sorted_rows(table.read()) == [("a", 1), (None, 3)]
    table.replace(make_dataframe(spark, [("whole", 0)], KEY_VALUE_SCHEMA))
    assert to_sorted_rows(table.read()) == [("whole", 0)]


def test_replace_rejects_schema_mismatch(spark, table):
    with pytest.raises(
        schemas.SchemaError, match="key is missing; value is bigint, not int"
    ):
        table.replace(spark.range(1).toDF("value"))


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    # The garbled strings are synthetic fuzz input.
    rng = random.Random(2)
    tokens = [
        *"\",\\\n\r\t #;'",
        "\r\n",
        "ñ",
        "\U0001f69a",
        "null",
        "\\N",
        "\ufeff",
        "\0",
        "\x85",
    ]
    texts = [
        *tokens,
        *("".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(3000)),
    ]
    schema = schemas.build_schema(
        first=schemas.TEXT, amount=schemas.MONEY, on=schemas.DATE, last=schemas.TEXT
    )
    amounts = [None, "-0.01", "9999999999999999.99"]
    dates = [None, day("0001-01-01"), day("1582-10-10"), day("9999-12-31")]
    rows = [
        (text, rng.choice(amounts), rng.choice(dates), text[::-1]) for text in texts
    ]
    original_df = make_dataframe(
        spark, [*rows, (None,) * 4, ("", None, None, "x" * 100_000)], schema
    )

    write_csv(original_df, str(tmp_path))
    expected_df = original_df.withColumn("first", F.nullif("first", F.lit("")))
    assert_same_rows(read_csv(spark, str(tmp_path), schema), expected_df)


def test_csv_output_is_readable_by_pyarrow(spark, tmp_path):
    df = make_dataframe(spark, [(' "Bahía",\n\\ ', None), (None, 3)], KEY_VALUE_SCHEMA)
    write_csv(df.coalesce(1), str(tmp_path), {"key": "clave"})
    [file] = tmp_path.glob("*.csv")
    assert file.read_text("utf-8").endswith("\n,3\n")
    assert pyarrow.csv.read_csv(file).to_pylist()[0] == {
        "clave": ' "Bahía",\n\\ ',
        "value": None,
    }


def test_csv_overwrite_clears_stale_rows_and_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    write_csv(spark.range(9, numPartitions=3), str(tmp_path))
    with pytest.raises(Exception, match="half way"):
        write_csv(
            spark.range(9).where(F.raise_error("half way").isNull()), str(tmp_path)
        )
    assert sum(len(pyarrow.csv.read_csv(file)) for file in tmp_path.rglob("*.csv")) == 9
    write_csv(spark.range(7, 8, numPartitions=1), str(tmp_path))
    contents = [file.read_text() for file in sorted(tmp_path.rglob("*.csv"))]
    assert contents == ["id\n7\n", "id\n", "id\n"]
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_reads_single_csv_file_with_spanish_headers(spark, tmp_path):
    content = "\ufeffid,nombre,sla_dias\r\nK1,Ñu,3.0\r\nK2,,\r\n"
    (tmp_path / "flota.csv").write_bytes(content.encode())
    star = read_star_csv(
        spark, str(tmp_path), spanish=True, names={"carriers": "flota.csv"}
    )
    assert to_sorted_rows(star.carriers) == [("K1", "Ñu", 3), ("K2", None, None)]
    with pytest.raises(Py4JJavaError, match="header"):
        read_staging(spark, str(tmp_path / "flota.csv")).collect()


def test_materialize_writes_under_shared_root(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    root = scratch.shared_root(spark).removeprefix("file:")
    assert files and all(root in file for file in files)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope():
        inner_df = scratch.materialize(outer_df)
        inner_file = Path(urlparse(inner_df.inputFiles()[0]).path)
        assert inner_file.exists()
    assert not inner_file.exists()
    assert outer_df.count() == 3


def test_scratch_cleanup_retains_only_final_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "shared_root", lambda _: str(tmp_path))

    @scratch.keeps_only_result
    def duplicate_rows(df):
        materialized_df = scratch.materialize(df)
        return materialized_df.union(materialized_df)

    result_df = duplicate_rows(spark.range(3))
    result_df = scratch.materialize_and_release(result_df, result_df.union(result_df))
    assert result_df.count() == 12 and len(list(tmp_path.iterdir())) == 1


def test_shared_root_falls_back_to_warehouse_dir_without_checkpoint_dir():
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "hdfs:/wh"}, sparkContext=context
    )
    assert scratch.shared_root(session).startswith("hdfs:/wh/")
