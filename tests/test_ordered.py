"""Test that block-partitioned windows match native windows and spread a hot key across tasks."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lanewise.operators.ordered import (
    with_row_number,
    with_running_aggregates,
    with_rolling_aggregates,
)
from lanewise.operators.quantiles import exact_quantiles
from lanewise.sources import schemas
from tests.support import assert_same_rows, make_dataframe, to_sorted_rows

SCHEMA = schemas.build_schema(
    group=schemas.TEXT,
    at=schemas.TIMESTAMP,
    amount=schemas.MONEY,
    id=schemas.LONG,
    value=schemas.INT,
)


def generate_skewed_rows(count: int) -> list[tuple]:
    rng = random.Random(count)
    timestamps = [
        None,
        *(datetime(2025, 1, 1) + timedelta(microseconds=n) for n in range(3)),
    ]
    return [
        (
            rng.choice(
                ['hot "\\\n', 'hot "\\\n', None, "\U0001f69a", f"g{rng.randrange(300)}"]
            ),
            rng.choice(timestamps),
            rng.choice([None, "0.01", "9999999999999999.98", "9999999999999999.99"]),
            row_id,
            rng.choice([None, -4, 1, 7]),
        )
        for row_id in rng.sample(range(10**6), count)
    ]


def sort_key() -> list:
    return ["at", -F.col("amount"), "id"]


@pytest.mark.parametrize(
    "count, by", [(0, []), (101, ["group"]), (5000, ["group"]), (5000, [])]
)
def test_running_aggregates_match_native_window(spark, count, by):
    df = make_dataframe(spark, generate_skewed_rows(count), SCHEMA)
    window = Window.partitionBy(*by).orderBy(*sort_key())
    aggregates = {
        "n": (F.sum, F.lit(1)),
        "total": (F.sum, "value"),
        "lowest": (F.min, "id"),
    }
    expected_cols = {
        name: agg_func(column).over(window)
        for name, (agg_func, column) in aggregates.items()
    }
    assert_same_rows(
        with_running_aggregates(df, by, sort_key(), **aggregates),
        df.withColumns(expected_cols),
    )


@pytest.mark.parametrize(
    "count, length", [(3, 30), (700, 1), (700, 30), (700, 200), (5000, 30)]
)
def test_rolling_aggregates_match_native_window(spark, count, length):
    df = make_dataframe(spark, generate_skewed_rows(count), SCHEMA)
    window = Window.partitionBy("group").orderBy(*sort_key()).rowsBetween(1 - length, 0)
    assert_same_rows(
        with_rolling_aggregates(
            df, ["group"], sort_key(), length, mean=(F.avg, "value")
        ),
        df.withColumn("mean", F.avg("value").over(window)),
    )


def test_skewed_group_is_distributed_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(200_000).withColumns({"group": F.lit("hot"), "day": F.lit(1)})
    numbered_df = with_row_number(df, ["group"], ["day", "id"], "position")
    partition_stats_df = numbered_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"),
        F.every(F.col("position") == F.col("id") + 1).alias("right"),
    )
    partitions = partition_stats_df.collect()
    assert all(partition.right for partition in partitions)
    assert max(partition.rows for partition in partitions) < 0.25 * 200_000


def test_row_numbers_are_correct_after_filter_with_many_blocks(spark, monkeypatch):
    monkeypatch.setattr("lanewise.operators.ordered._block_count", lambda *_: 600)
    df = spark.range(300_000).withColumn("group", F.col("id") % 3)
    numbered_df = with_row_number(df, ["group"], ["id"], "position")
    is_correct = F.col("position") * 3 == F.col("id") + 2
    assert (
        numbered_df.where("group = 1").agg(F.count_if(is_correct)).first()[0] == 100_000
    )


def test_exact_quantiles_match_sorted_list_reference(spark):
    rows = generate_skewed_rows(3000)
    ids_by_group = {}
    for group, _, _, row_id, _ in rows:
        ids_by_group.setdefault(group, []).append(row_id)
    expected = {
        (
            group,
            len(ids),
            sorted(ids)[(len(ids) - 1) // 2],
            sorted(ids)[(9 * len(ids) - 1) // 10],
        )
        for group, ids in ids_by_group.items()
    }
    result = exact_quantiles(
        make_dataframe(spark, rows, SCHEMA), ["group"], "id", median=0.5, high=0.9
    )
    assert set(to_sorted_rows(result)) == expected
