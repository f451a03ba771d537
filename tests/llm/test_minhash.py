"""Test MinHash deduplication against brute-force pairwise Jaccard similarity of shingle sets."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lanewise.llm.jobs import run_near_duplicates
from lanewise.llm.minhash import MinMaxHash, drop_near_duplicates, find_near_duplicates
from tests.llm import support
from tests.llm.support import index_by_id, documents


def brute_force_dedup(
    texts: dict[int, str], shingle_size: int, threshold_pct: int
) -> dict[int, tuple]:
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = support.split_words(
            re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        )
        starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
        shingle_sets[doc_id] = {" ".join(words[i : i + shingle_size]) for i in starts}
    edges = []
    for (a, shingles_a), (b, shingles_b) in combinations(shingle_sets.items(), 2):
        sizes = len(shingles_a), len(shingles_b)
        if 100 * min(sizes) >= threshold_pct * max(sizes) > 0:
            overlap = len(shingles_a & shingles_b)
            edges += [(a, b)] * (
                100 * overlap >= threshold_pct * (sum(sizes) - overlap)
            )
    component_ids = support.reference_connected_components(shingle_sets, edges)
    return {
        i: (len(shingle_sets[i]), component_ids[i], component_ids[i] == i)
        for i in shingle_sets
    }


def collect_dedup_results(result_df) -> dict[int, tuple]:
    return {
        i: (r.n_shingles, r.component_id, r.kept)
        for i, r in index_by_id(result_df).items()
    }


def make_numbered_words(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, end))


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    texts = pa.array(
        [make_numbered_words("w", 0, 80), make_numbered_words("w", 20, 100)]
    )
    match_rates = []
    for seed in range(40):
        hasher = MinMaxHash(shingle_words=1, seed=seed)
        signatures = hasher.signatures(hasher.shingle_sets(texts))
        assert len(signatures) == 2 * hasher.permutations
        match_rates.append(
            (signatures[:, 0] == signatures[:, 1]).reshape(2, -1).mean(axis=1)
        )
    assert np.mean(match_rates, axis=0) == pytest.approx([0.6, 0.6], abs=0.02)
    assert np.var(np.mean(match_rates, axis=1)) < np.var(match_rates, axis=0).min()


def test_report_matches_brute_force(spark, medium_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in support.read_sample_table(medium_dir)
    }
    assert collect_dedup_results(
        run_near_duplicates(spark, medium_dir)
    ) == brute_force_dedup(texts, 3, 85)


def test_matches_brute_force_on_chained_duplicates_and_borderline_pairs(spark):
    rng, texts = random.Random(0), []
    for _ in range(120):
        words = (
            make_numbered_words("w", 0, 60).split()
            if len(texts) < 40
            else rng.choice(texts).split()
        )
        for position in rng.sample(
            range(60), 2 if len(texts) < 40 else rng.randint(1, 2)
        ):
            words[position] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    texts += [make_numbered_words("a", 0, 22), make_numbered_words("a", 0, 19)]
    texts += [make_numbered_words("b", 0, 22), make_numbered_words("b", 0, 18)]
    texts += [
        "Two  Words",
        "two\nwords",
        "two words more",
        "ÉTÉ",
        "été",
        texts[3].upper(),
    ]
    rng.shuffle(texts)
    # Large LSH buckets leave many edges between non-hub documents, and small blocks force many tiles.
    hasher = MinMaxHash(3, 85, band_values=1, block_shingles=2_000)
    expected = brute_force_dedup(dict(enumerate(texts)), 3, 85)
    assert (
        collect_dedup_results(find_near_duplicates(documents(spark, texts), hasher))
        == expected
    )
    assert 20 < sum(is_kept for _, _, is_kept in expected.values()) < 110


def test_assigns_components_to_edge_case_rows(spark):
    docs_df = support.odd_documents(spark)
    rows = find_near_duplicates(docs_df).collect()
    assert len(rows) == len(support.edge_case_rows()) and {
        row.root for row in rows
    } == {"mine"}
    assert all(row.kept and row.component_id == row.doc_id for row in rows)
    assert sum(row.n_shingles == 0 for row in rows) == 4
    assert find_near_duplicates(support.no_documents(spark)).collect() == []


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = make_numbered_words("w", 0, 50)
    rows = [(4, text, "a"), (4, text, "b"), (None, text, "c")]
    rows += [(9, f"{text} end", "d"), (7, None, "e")]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, kept string"
    ).coalesce(2)
    deduplicated = index_by_id(drop_near_duplicates(docs_df))
    assert sorted(deduplicated) == [4, 7] and deduplicated[4].kept in "ab"
