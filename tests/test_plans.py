"""Test physical plan properties that only matter at scale and could otherwise regress silently."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise import catalog
from lanewise.operators.fact import build_enriched_fact
from lanewise.operators.star import join_customer
from lanewise.plans.dashboard import kpis, pages, trends
from lanewise.plans.delivery import backlog
from lanewise.plans.staging.quality import find_duplicate_conflicts
from lanewise.plans.warehouse.build import run_warehouse_refresh
from lanewise.sources import schemas
from lanewise.sources.inputs import read_input
from lanewise.sources.scratch import materialize
from lanewise.sources.tables import StoredTable
from lanewise.sources.warehouse import read_orders
from tests import support


@pytest.fixture(autouse=True)
def unabridged_plans(configure):
    configure("spark.sql.maxMetadataStringLength", "10000")


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_scanned_columns(plan: str, table: str) -> set[str]:
    [schema] = re.findall(rf"{table}.*ReadSchema: struct<(.*)>", plan)
    return set(re.findall(r"(\w+):", schema))


def test_cleaning_pushes_down_filters_and_deduplicates_before_shuffle(spark, small_dir):
    plan = get_physical_plan(kpis.run_carrier_scorecard(spark, small_dir))
    assert "GreaterThan(sales_amount,0.00)" in plan
    assert re.search(
        r"Exchange hashpartitioning\(order_id.*\n.*WindowGroupLimit.*Partial", plan
    )
    assert plan.count("Exchange hashpartitioning") == 2


def test_measures_prune_unused_columns(spark, small_dir):
    plan = get_physical_plan(trends.run_sales_yoy_by_region_month(spark, small_dir))
    required_cols = {
        "ingest_seq",
        "order_id",
        "dest_region",
        "sales_amount",
        "order_date",
    }
    assert get_scanned_columns(plan, "staging_shipments") == required_cols


def test_warehouse_slice_prunes_partitions_and_pushes_down_dimension_filters(
    spark, small_dir, tmp_path
):
    run_warehouse_refresh(spark, small_dir, str(tmp_path))
    plan = get_physical_plan(pages.run_filtered_slice_measures(spark, str(tmp_path)))
    assert re.search(r"PartitionFilters: \[[^\]]*order_year#\d+ >= 2025", plan)
    assert "EqualTo(segment,Particular)" in plan
    assert get_scanned_columns(plan, "dim_product") == {"product_id", "category"}


def test_fact_windows_are_partitioned_by_block_with_one_shuffle_each(spark, small_dir):
    plan = get_physical_plan(
        build_enriched_fact(read_input(spark, small_dir, "staging_shipments"))
    )
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows and all("_block" in window for window in windows)
    assert plan.count("Exchange shufflepartitionidpassthrough") == 2
    assert not re.search(r"Exchange hashpartitioning\((customer|carrier)_id", plan)


def test_lookup_pushes_down_keys_or_key_range(spark, tmp_path):
    df = spark.range(100)
    table = StoredTable(spark, str(tmp_path), df.schema, ["id"])
    table.replace(df)
    plan = get_physical_plan(table.lookup(spark.range(40, 443)))
    assert "And(GreaterThanOrEqual(id,40),LessThanOrEqual(id,442))" in plan
    assert "EqualTo(id,40)" in get_physical_plan(table.lookup(spark.range(40, 41)))


@pytest.mark.parametrize(
    "name",
    [name for name, job in catalog.jobs().items() if job.package.endswith("dashboard")],
)
def test_dashboard_plans_have_no_cross_joins_or_python_udfs(spark, small_dir, name):
    plan = get_physical_plan(catalog.jobs()[name].run(spark, small_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|Python|Pandas|Arrow", plan)


@pytest.fixture
def lopsided_records(spark, configure) -> DataFrame:
    """Disable auto-broadcast and return skewed records; a third share one order and customer ID."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "32")
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    key = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    null_cols = {
        field.name: F.lit(None).cast(field.dataType) for field in schemas.STAGING
    }
    populated_cols = {"ingest_seq": F.col("id"), "order_id": key, "customer_id": key}
    populated_cols["dest_region"] = F.md5(F.col("id").cast("string"))
    return materialize(
        spark.range(60_000, numPartitions=8).withColumns(null_cols | populated_cols)
    )


def test_customer_join_splits_skewed_partition(lopsided_records):
    customers_df = lopsided_records.select(
        "customer_id", F.lit("Retail").alias("segment")
    ).distinct()
    joined_df = join_customer(lopsided_records, materialize(customers_df))
    aggregated_df = joined_df.groupBy("segment").agg(F.max("dest_region"))
    aggregated_df.collect()
    assert "skew=true" in get_physical_plan(aggregated_df)


def test_duplicate_conflict_check_splits_skewed_partition(lopsided_records):
    conflicts_df = find_duplicate_conflicts(lopsided_records)
    assert conflicts_df.collect() == [("hot", 20_000, 20_000, "dest_region", 0, 59_997)]
    assert "skew=true" in get_physical_plan(conflicts_df)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_customer_join_uses_shuffled_hash_join_without_broadcast_or_sort(
    spark, small_dir, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    tables = [
        read_input(spark, small_dir, name)
        for name in ("staging_shipments", "customer_master")
    ]
    plan = get_physical_plan(join_customer(*tables))
    assert re.search("ShuffledHashJoin.*BuildRight", plan)
    assert not re.search("Broadcast|Sort", plan)


def test_overdue_queue_joins_customers_in_separate_shuffle_stage(
    spark, small_dir, monkeypatch
):
    plans = []

    def capture_plan_and_materialize(df: DataFrame) -> DataFrame:
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(backlog, "materialize", capture_plan_and_materialize)
    backlog.run_overdue_order_queue(spark, small_dir)
    [plan] = [plan for plan in plans if "customer_master" in plan]
    assert "Broadcast" not in plan
    assert plan.count("Exchange hashpartitioning(customer_id") == 2


def test_overdue_queue_shuffles_only_candidate_orders(spark, tmp_path):
    record = support.record
    records = [
        record(f"D{n}", customer_id=support.make_incompressible_text(n))
        for n in range(500)
    ]
    records += [record("open", took=None), record("open")]
    records += [record("closed", took=None), record("closed", "2025-03-02")]
    records += [
        record("rebooked", sales_amount=0),
        record("rebooked", took=None, status=None),
    ]
    records += [record(None), record(None, "2025-03-01", delivered_date="2025-3-4")]
    data_dir = support.write_inputs(
        tmp_path / "in", staging_shipments=support.add_sequence_numbers(records)
    )
    positions = {}

    def run_job() -> None:
        queue_df = backlog.run_overdue_order_queue(spark, data_dir)
        positions.update(queue_df.select("order_id", "queue_position").collect())

    shuffle_bytes = support.measure_shuffle_bytes(spark, tmp_path, run_job)
    assert positions == {None: 1, "open": 2, "rebooked": 3}
    assert shuffle_bytes < 50_000


def test_records_per_task_do_not_grow_with_staging_size(spark, tmp_path, configure):
    configure("spark.sql.files.minPartitionNum", "1")
    # Each small file counts as 8 MB towards a split.
    configure("spark.sql.files.openCostInBytes", "8m")
    table_dir = tmp_path / "staging_shipments.parquet"
    original_conf = spark.conf.getAll
    table_dir.mkdir()

    def measure_max_task_records(num_files: int) -> int:
        for n, record in enumerate(
            support.add_sequence_numbers(
                support.record(f"O{n}") for n in range(num_files)
            )
        ):
            pq.write_table(
                support.make_arrow_table([record], schemas.STAGING),
                table_dir / f"{n}.parquet",
            )
        orders_df = read_orders(spark, str(tmp_path))
        assert orders_df.sparkSession is spark and orders_df.count() == num_files
        task_metrics = support.collect_task_metrics(spark, tmp_path, orders_df.collect)
        return max(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics)

    assert measure_max_task_records(6) == measure_max_task_records(24) == 4
    assert spark.conf.getAll == original_conf
    configure("spark.sql.files.maxPartitionBytes", "64m")
    assert measure_max_task_records(24) == 8
