"""Test tiled pairwise comparison and union-find against brute-force references."""

from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lanewise.llm.common.tiles import compare_in_tiles, union_components
from tests.llm.support import reference_connected_components

MEMBERS_SCHEMA = "group long, key long, settled boolean, weight int"


def make_member_rows(*group_sizes: tuple[int, int]) -> list[tuple]:
    """Build member rows from one ``(n_unsettled, n_settled)`` pair per group."""
    return [
        (group, 100 * group + i, i >= n_unsettled, 1)
        for group, (n_unsettled, n_settled) in enumerate(group_sizes)
        for i in range(n_unsettled + n_settled)
    ]


def run_tiled_comparison(spark, rows: list[tuple], compare, schema: str) -> list[tuple]:
    members = spark.createDataFrame(rows, MEMBERS_SCHEMA).coalesce(2)
    return sorted(
        compare_in_tiles(members, members.select("key"), 4, compare, schema).collect()
    )


def test_each_pair_is_compared_once_unless_both_are_settled(spark):
    def list_pairs(batch, tiles):
        keys = batch["key"].to_numpy()
        index_pairs = [
            (i, j) for left, right in tiles for i in left for j in right if i < j
        ]
        key_pairs = np.sort(keys[np.array(index_pairs, int).reshape(-1, 2)])
        return pa.record_batch({"a": key_pairs[:, 0], "b": key_pairs[:, 1]})

    rows = make_member_rows(
        (1, 0), (0, 9), (1, 1), (3, 0), (3, 5), (1, 30), (30, 0), (30, 1), (17, 23)
    )
    expected = [
        (a[1], b[1]) for a, b in combinations(rows, 2) if a[0] == b[0] and not a[2]
    ]
    assert run_tiled_comparison(spark, rows, list_pairs, "a long, b long") == expected


def test_small_group_members_are_not_replicated(spark):
    rows = run_tiled_comparison(
        spark,
        make_member_rows((4, 2)),
        lambda batch, _: batch.select(["key"]),
        "key long",
    )
    assert [row.key for row in rows] == list(range(6))


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=4))
)
def test_edges_can_be_added_incrementally(edge_batches):
    roots = np.arange(20)
    for edges in edge_batches:
        union_components(roots, *np.array(edges, int).reshape(-1, 2).T)
    assert dict(enumerate(roots)) == reference_connected_components(
        range(20), sum(edge_batches, [])
    )
