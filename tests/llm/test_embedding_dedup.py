"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from lanewise.llm.embedding_dedup import PivotIndex, find_near_duplicate_vectors
from lanewise.llm.jobs import run_embedding_duplicates
from tests.llm import support

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.95) & ~np.eye(
        len(normalized), dtype=bool
    )
    component_ids = support.reference_connected_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    return [
        (adjacency[i].sum(), component_ids[i], component_ids[i] == i)
        for i in component_ids
    ]


def collect_dedup_results(result_df) -> list[tuple]:
    return [
        (r.n_links, r.component_id, r.kept)
        for _, r in sorted(support.index_by_id(result_df).items())
    ]


def run_vector_dedup(spark, vectors: np.ndarray, index: PivotIndex) -> list[tuple]:
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), VECTORS_SCHEMA
    ).coalesce(3)
    return collect_dedup_results(find_near_duplicate_vectors(vectors_df, index))


def test_report_matches_brute_force(spark, small_dir):
    rows = sorted(
        support.read_sample_table(small_dir, "embeddings"),
        key=lambda row: row["vec_id"],
    )
    expected = brute_force_dedup(np.array([row["embedding"] for row in rows]))
    assert collect_dedup_results(run_embedding_duplicates(spark, small_dir)) == expected


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(0)
    base, orthogonal = np.linalg.qr(rng.normal(size=(3_000, 64, 2)))[0].transpose(
        2, 0, 1
    )
    cosines = np.repeat([0.95001, 0.94999], 1_500)[:, None]
    vectors = np.vstack(
        [base, 7 * (cosines * base + np.sqrt(1 - cosines**2) * orthogonal)]
    )
    n_links = np.array(
        [row[0] for row in run_vector_dedup(spark, vectors, PivotIndex())]
    ).reshape(4, -1)
    assert (
        n_links[::2].mean() >= 0.99 and n_links.max() == 1 and not n_links[1::2].any()
    )


@pytest.mark.parametrize(
    "index", [PivotIndex(block_rows=40), PivotIndex(nearest=8, list_length=1)]
)
def test_counts_pairs_once_in_skewed_and_loose_clusters(spark, index):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(61, 24))[
        np.append(np.zeros(300, int), np.arange(300) // 5 + 1)
    ]
    noise_scale = np.repeat([0.0, 0.05, 0.22, 0.22], [100, 100, 100, 300])[:, None]
    vectors = rng.permutation(
        centroids + noise_scale * rng.normal(size=centroids.shape)
    )
    assert run_vector_dedup(spark, vectors, index) == brute_force_dedup(vectors)


def test_counts_pairs_once_in_loose_cluster_spanning_multiple_chunks(spark):
    vectors = 1 + 0.25 * np.random.default_rng(2).normal(size=(900, 24))
    assert run_vector_dedup(
        spark, vectors, PivotIndex(block_rows=600)
    ) == brute_force_dedup(vectors)


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [(10 + i, vector) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(3, [1e300, 0.0])] * 2 + [
        (None, [1e-300, 0.0]),
        (5, [2.0]),
        (6, [0.0, 1.0]),
    ]
    vectors_df = (
        spark.createDataFrame(rows, VECTORS_SCHEMA)
        .coalesce(2)
        .selectExpr("*", "0 key", "0 kept")
    )
    result = find_near_duplicate_vectors(vectors_df).collect()
    expected = {i: (0, i, True) for i, _ in rows}
    expected |= {3: (2, 3, True), None: (2, 3, False), 5: (2, 3, False)}
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in result} == expected
    assert len(result) == len(rows) and {row.key for row in result} == {0}
    assert find_near_duplicate_vectors(vectors_df.limit(0)).collect() == []
