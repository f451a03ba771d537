"""Tests for jobs that persist tables: their output and whether they can be safely rerun."""

import random
from functools import partial
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from lanewise import catalog
from lanewise.operators.fact import build_enriched_fact, project_fact
from lanewise.plans.staging import arrivals, csv_load, quality
from lanewise.plans.warehouse import (
    build,
    corrections,
    customer_dimension,
    exports,
    merge,
)
from lanewise.sources import schemas, versions, warehouse
from lanewise.sources.inputs import read_input
from lanewise.sources.star_csv import read_staging, read_star_csv
from lanewise.sources.tables import SIGN_COLUMN, StoredTable
from tests.odd_data import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    batch,
    make_incompressible_text,
    measure_shuffle_bytes,
    day,
    make_dataframe,
    add_sequence_numbers,
    query_with_fact,
    record,
    to_sorted_rows,
    rows_read,
    staging,
    collect_task_metrics,
    write_inputs,
)

JOBS = catalog.jobs()


def read_latest_version(spark, path: Path):
    return spark.read.parquet(versions.latest_version_folder(spark, str(path)))


@pytest.fixture(scope="module")
def warehouse_dir(spark, odd_dir, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("warehouse"))
    build.run_warehouse_refresh(spark, odd_dir, output_dir)
    for view in ("carrier_scorecard", "regional_bottlenecks"):
        assert all(output_dir in file for file in spark.table(view).inputFiles())
        assert_matches_sql(spark.table(view), view, odd_dir)
    return output_dir


@pytest.mark.parametrize(
    "name",
    [
        "calendar_daily_orders",
        "fact_rule_checks",
        "filtered_slice_measures",
        "customer_sales_yoy",
    ],
)
def test_warehouse_reports_skip_deduplication(spark, odd_dir, warehouse_dir, name):
    report_df = JOBS[name].run(spark, warehouse_dir)
    assert_matches_sql(report_df, name, odd_dir)
    assert "WindowGroupLimit" not in report_df._jdf.queryExecution().toString()


def test_refresh_fails_before_writing_on_invalid_input_schema(spark, tmp_path):
    data_dir = write_inputs(tmp_path / "in")
    carriers_path = Path(data_dir, "carrier_master.parquet")
    pq.write_table(pq.read_table(carriers_path).drop_columns("sla_days"), carriers_path)
    with pytest.raises(
        schemas.SchemaError, match="carrier_master: sla_days is missing"
    ):
        build.run_warehouse_refresh(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_csv_export_overwrites_all_six_tables(spark, small_dir, odd_dir, tmp_path):
    exports.run_star_schema_build(spark, small_dir, str(tmp_path))
    fact_df = exports.run_star_schema_build(spark, odd_dir, str(tmp_path), spanish=True)

    expected_star = warehouse.derive_star(spark, odd_dir).with_fact(fact_df)
    exported_star = read_star_csv(spark, str(tmp_path / "processed"), spanish=True)
    for name in warehouse.TABLE_FOLDERS:
        assert_same_rows(
            getattr(exported_star, name), getattr(expected_star, name).replace("", None)
        )
    raw_df = read_staging(
        spark, str(tmp_path / "raw/staging_shipments"), True, schemas.STAGING
    )
    assert_same_rows(
        raw_df, read_input(spark, odd_dir, "staging_shipments").replace("", None)
    )

    for name, folder in warehouse.TABLE_FOLDERS.items():
        csv_glob = f"{tmp_path}/processed/{folder}/**/*.csv"
        duckdb_rows = duckdb.read_csv(
            csv_glob, header=True, all_varchar=True, quotechar='"', escapechar='"'
        )
        assert len(duckdb_rows) == getattr(expected_star, name).count()


def test_update_cycle_is_idempotent_and_visible_to_other_sessions(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path / "in",
        staging_shipments=add_sequence_numbers(
            [record("A", took=9), record("B", "2025-03-05", 1)]
        ),
        staging_batch=add_sequence_numbers([record("A", "2025-03-07", 2)], "batch_seq"),
        customer_updates=[(1, "C1", "Trade", None, None, day("2025-01-01"))],
        carrier_master=[("K1", "Swift", 3)],
    )
    output_dir = str(tmp_path / "out")
    other_session = spark.newSession()
    for _ in range(2):
        assert to_sorted_rows(
            JOBS["warehouse_update_cycle"].run(spark, data_dir, output_dir)
        ) == [
            ("after", "Trade", "Swift", 2, 200, 60, 1.0),
            ("before", None, "Swift", 2, 200, 60, 0.5),
        ]
        assert warehouse.fact_table(spark, output_dir).version() == 2
        assert warehouse.dimension_table(spark, output_dir, "customers").version() == 2
    assert other_session.sql(
        "SELECT otdr_pct FROM global_temp.carrier_scorecard"
    ).first() == (100,)
    assert other_session.sql(
        "SELECT late_rate_pct FROM global_temp.regional_bottlenecks"
    ).first() == (0,)
    fact_df = warehouse.read_orders(spark, output_dir)
    restated_df = fact_df.select("order_id", "purchase_seq", "moving_avg_days")
    assert to_sorted_rows(restated_df) == [("A", 2, 1.5), ("B", 1, 1.0)]


def test_incremental_merge_reads_fewer_rows_than_full_build(spark, large_dir, tmp_path):
    fact_table = warehouse.fact_table(spark, str(tmp_path))
    measure_rows_read = partial(rows_read, spark, tmp_path)
    build_rows_read = measure_rows_read(
        lambda: build.build_fact(spark, large_dir, str(tmp_path))
    )

    existing_order = (
        fact_table.read().where("purchase_seq = 3").dropna().orderBy("order_id").first()
    )
    keys = {
        "customer_id": existing_order.customer_id,
        "carrier_id": existing_order.carrier_id,
    }
    single_record_df = batch(spark, [record("new", "2026-06-30", **keys)])
    assert (
        measure_rows_read(lambda: merge.merge_load(fact_table, single_record_df))
        < fact_table.read().count() / 2
    )

    batch_df = read_input(spark, large_dir, "staging_batch")
    assert (
        measure_rows_read(lambda: merge.merge_load(fact_table, batch_df))
        < build_rows_read
    )
    merge.merge_load(fact_table, batch_df)
    assert fact_table.version() == 3


def test_csv_round_trip_does_not_fill_missing_status(spark, tmp_path):
    records = [
        record("A", status=None),
        record("B", status=""),
        record("C", status=" late "),
    ]
    data_dir = write_inputs(tmp_path, staging_shipments=add_sequence_numbers(records))
    reloaded_df = exports.run_star_csv_reload(spark, data_dir).select(
        "order_id", "status"
    )
    assert to_sorted_rows(reloaded_df) == [("A", None), ("B", None), ("C", " late ")]


def test_quarantine_tables_contain_raw_rows(spark, odd_dir, tmp_path):
    quality.run_staging_quarantine(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        read_latest_version(spark, tmp_path / "staging_quarantine").select(
            *schemas.STAGING.names
        ),
        query_with_fact(
            odd_dir, "FROM staging_shipments ANTI JOIN fact USING (ingest_seq)"
        ),
    )

    corrections.run_fact_correction_upsert(spark, odd_dir, str(tmp_path))
    invalid_seq_sql = "SELECT ingest_seq FROM records WHERE from_batch AND NOT is_valid"
    assert_same_rows(
        read_latest_version(spark, tmp_path / "batch_quarantine").drop("reason"),
        query_with_fact(
            odd_dir, f"FROM staging_batch WHERE batch_seq IN ({invalid_seq_sql})"
        ),
    )

    rejected_df = csv_load.run_staging_csv_load(spark, odd_dir, str(tmp_path)).where(
        "NOT loaded"
    )
    assert_same_rows(
        read_latest_version(spark, tmp_path / "csv_quarantine").select(
            *schemas.CSV_LINES.names
        ),
        read_input(spark, odd_dir, "staging_csv_lines").join(
            rejected_df, "line_id", "left_semi"
        ),
    )


def test_compacted_merge_is_read_without_join(spark, odd_dir):
    merged_df = merge.run_fact_incremental_merge(spark, odd_dir, compact=True)
    assert_matches_sql(merged_df, "fact_incremental_merge", odd_dir)
    assert "Join" not in merged_df._jdf.queryExecution().toString()


def test_append_batch_appends_each_distinct_batch_once(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), arrivals.STORED_STAGING_SCHEMA)
    for order_id in "ABA":
        arrivals.append_batch(table, batch(spark, [record(order_id)]))
    assert to_sorted_rows(table.read().select("ingest_seq", "order_id")) == [
        (1, "A"),
        (2, "B"),
    ]


def test_customer_upsert_handles_out_of_order_updates(spark, odd_dir, tmp_path):
    master_df = read_input(spark, odd_dir, "customer_master")
    warehouse.dimension_table(spark, str(tmp_path), "customers").replace(master_df)
    table = customer_dimension.current_customers_table(spark, str(tmp_path))
    updates = generate_edge_case_tables()["customer_updates"]
    for update_batch in (updates[::2], updates[1::2]):
        customer_dimension.apply_updates(
            table, make_dataframe(spark, update_batch, schemas.CUSTOMER_UPDATES)
        )
    current_df = table.read().drop("update_seq").fillna({"action": "kept"})
    assert_matches_sql(current_df, "customer_dim_upsert", odd_dir)


def test_small_merges_rewrite_few_orders_and_match_full_rebuild(spark, tmp_path):
    rng = random.Random(4)

    def make_random_record(order_number: int) -> dict:
        order_date = day(
            "2024-11-01", rng.choice([rng.randrange(400), 10 * rng.randrange(8)])
        )
        return record(
            f"O{order_number}",
            str(order_date),
            rng.choice([None, *range(12)]),
            customer_id=rng.choice([None, *(f"C{n}" for n in range(300))]),
            carrier_id=rng.choice([None, "K1"]),
        )

    records = [make_random_record(order_number) for order_number in range(4000)]
    fact_table = warehouse.fact_table(spark, str(tmp_path))
    fact_table.replace(
        warehouse.with_order_year(build_enriched_fact(staging(spark, records)))
    )
    for version in (2, 3):
        batch_records = [make_random_record(rng.randrange(6000)) for _ in range(12)]
        merge.merge_load(fact_table, batch(spark, batch_records))
        records += batch_records

        assert_same_rows(
            project_fact(fact_table.read()),
            build_enriched_fact(staging(spark, records)),
        )
        rows_written = (
            fact_table.changes(version - 1, version).where(f"{SIGN_COLUMN} > 0").count()
        )
        assert len(batch_records) < rows_written < len(records) / 5


def test_correction_on_skewed_customer_shuffles_full_rows_once(spark, tmp_path):
    records = [
        record(f"O{n}", dest_region=make_incompressible_text(n)) for n in range(1000)
    ]
    fact_table = warehouse.fact_table(spark, str(tmp_path))
    fact_table.replace(
        warehouse.with_order_year(build_enriched_fact(staging(spark, records)))
    )
    batch_records = [record("O500", "2025-03-01", 9)]
    run_corrections = partial(
        corrections.apply_corrections, fact_table, batch(spark, batch_records)
    )
    assert measure_shuffle_bytes(spark, tmp_path, run_corrections) < 1.5 * 1000 * len(
        make_incompressible_text(0)
    )
    assert_same_rows(
        project_fact(fact_table.read()),
        build_enriched_fact(staging(spark, records + batch_records)),
    )


def test_build_shuffles_non_duplicate_orders_only_for_its_two_windows(spark, tmp_path):
    records = [
        record(f"O{n}", dest_region=make_incompressible_text(n)) for n in range(1000)
    ]
    records += [
        record("O7", "2025-03-01"),
        record("O8"),
        record(None),
        record(None, took=1),
    ]
    data_dir = write_inputs(
        tmp_path / "in", staging_shipments=add_sequence_numbers(records)
    )
    run_build = partial(build.build_fact, spark, data_dir, str(tmp_path))
    assert measure_shuffle_bytes(spark, tmp_path, run_build) < 2.6 * 1000 * len(
        make_incompressible_text(0)
    )
    fact_df = project_fact(warehouse.fact_table(spark, str(tmp_path)).read())
    assert_matches_sql(fact_df, "fact_enriched_build", data_dir)


def test_order_id_bitmap_collisions_do_not_affect_merge_result(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr("lanewise.operators.relational._BITMAP_WORDS", 1)
    merged_df = merge.run_fact_incremental_merge(spark, odd_dir)
    assert_matches_sql(merged_df, "fact_incremental_merge", odd_dir)


def test_fact_export_writes_once_and_ignores_unrelated_files_on_read(spark, tmp_path):
    records = add_sequence_numbers([record(f"O{n}", took=n % 7) for n in range(50)])
    data_dir = write_inputs(tmp_path / "in", staging_shipments=records)
    run_export = partial(
        exports.run_staging_files_to_fact, spark, data_dir, str(tmp_path)
    )
    task_metrics = collect_task_metrics(spark, tmp_path, run_export)
    # Each record is written three times: to the staging files, the cleaned records and the export.
    assert (
        sum(task["Output Metrics"]["Records Written"] for task in task_metrics)
        == 3 * 50
    )
    (tmp_path / "file_exchange/fact_shipments/notes.txt").write_text(
        "for the dashboard"
    )
    assert_matches_sql(run_export(), "staging_files_to_fact", data_dir)


def test_star_csv_reload_does_not_shuffle_carrier_attributes_with_orders(
    spark, tmp_path
):
    data_dir = write_inputs(
        tmp_path / "in",
        staging_shipments=add_sequence_numbers(
            [record(f"O{n}", carrier_id=f"K{n}") for n in range(200)]
        ),
        customer_master=[("C1", "Trade", "North", 3)],
        carrier_master=[(f"K{n}", make_incompressible_text(n), 3) for n in range(200)],
    )
    denormalized_df = exports.run_star_csv_reload(spark, data_dir)
    assert measure_shuffle_bytes(
        spark, tmp_path, denormalized_df.collect
    ) < 0.5 * 200 * len(make_incompressible_text(0))
    assert_matches_sql(denormalized_df, "star_csv_reload", data_dir)
