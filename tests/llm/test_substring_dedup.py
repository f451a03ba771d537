"""Test suffix arrays and substring deduplication against brute-force references."""

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lanewise.llm.jobs import run_repeated_passages
from lanewise.llm.substring_dedup import remove_duplicate_substrings
from lanewise.llm.suffix_arrays import (
    build_lcp_array,
    merge_sorted_runs,
    build_suffix_array,
)
from tests.llm import support
from tests.llm.support import index_by_id, documents, generate_text

BYTE_CHUNKS_STRATEGY = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9, b"\0" * 11]), min_size=1
)


def brute_force_dedup(texts: list[str | None], length: int) -> list[tuple]:
    """Return the size in bytes, removed spans and remaining bytes of each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[i : i + length]
        for text in encoded_texts
        for i in range(len(text) - length + 1)
    )
    results = []
    for text in encoded_texts:
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                duplicate_mask[i : i + length] = b"\1" * length
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                len(text),
                [match.span() for match in re.finditer(b"\1+", duplicate_mask)],
                kept_bytes,
            )
        )
    return results


def outcome(row) -> tuple:
    return row.n_bytes, [tuple(span) for span in row.removed], bytes(row.kept_bytes)


@settings(max_examples=300, deadline=None, database=None)
@given(parts=BYTE_CHUNKS_STRATEGY, depth=st.integers(8, 50))
def test_suffix_array_is_sorted_and_lcp_array_is_exact(parts, depth):
    data = b"".join(parts)
    text = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(text, depth)
    prefixes = [data[i : i + depth].ljust(depth, b"\0") for i in suffix_array]
    assert sorted(suffix_array) == list(range(len(data))) and prefixes == sorted(
        prefixes
    )
    expected = [0] + [len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])]
    assert build_lcp_array(text, suffix_array, depth).tolist() == expected


@settings(deadline=None, database=None)
@given(
    runs=st.lists(st.lists(st.binary(min_size=2, max_size=2)).map(sorted), min_size=1)
)
def test_merged_runs_are_sorted(runs):
    strings = [string for run in runs for string in run]
    offsets = np.cumsum([0, *map(len, runs)])
    order = merge_sorted_runs(np.frombuffer(b"".join(strings), "S2"), offsets)
    assert [strings[i] for i in order] == sorted(strings)


def test_report_matches_brute_force(spark, small_dir):
    rows = index_by_id(run_repeated_passages(spark, small_dir))
    docs = support.read_sample_table(small_dir)
    for doc, (n_bytes, removed_spans, kept_bytes) in zip(
        docs, brute_force_dedup([doc["text"] for doc in docs], 200)
    ):
        expected = (
            n_bytes,
            n_bytes - len(kept_bytes),
            len(removed_spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        assert tuple(rows[doc["doc_id"]])[1:] == expected
    assert 0 < sum(row.n_removed > 0 for row in rows.values()) < len(rows)


def test_duplicates_at_length_threshold_within_and_across_documents(spark):
    below_threshold = generate_text(1, 99)[:199]
    at_threshold = generate_text(2, 99)[:200]
    split_text = generate_text(3, 99)[:300]
    texts = [
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        f"é{at_threshold}é",
        f"©{at_threshold}è",
        "a" * 200,
        "b" * 201,
    ]
    texts += [
        split_text[:150],
        split_text[150:],
        split_text,
        "c" * 300_000,
        generate_text(4, 15) * 400,
    ]
    rows = index_by_id(remove_duplicate_substrings(documents(spark, texts)))
    assert [outcome(rows[i]) for i in range(len(texts))] == brute_force_dedup(
        texts, 200
    )
    assert [i for i in sorted(rows) if rows[i].removed] == [2, 3, 5, 9, 10]
    assert rows[2].kept_bytes == b"\xc3\xa9"


@pytest.mark.parametrize(
    "copies_per_shard, shard_bytes", [(1, 1), (3, 500), (64, 1 << 18)]
)
def test_result_is_independent_of_sharding(spark, copies_per_shard, shard_bytes):
    rng = random.Random(0)
    passages = ["".join(rng.choices("ab\0é", k=rng.randint(5, 60))) for _ in range(150)]
    texts = ["".join(rng.choices(passages + passages[:1] * 40, k=3)) for _ in range(90)]
    rows = index_by_id(
        remove_duplicate_substrings(
            documents(spark, texts), 21, copies_per_shard, shard_bytes
        )
    )
    assert [outcome(rows[i]) for i in range(len(texts))] == brute_force_dedup(texts, 21)


def test_edge_case_rows_are_treated_as_separate_documents(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    result = remove_duplicate_substrings(support.odd_documents(spark))
    input_rows = support.edge_case_rows()
    expected = zip(
        [row[0] for row in input_rows],
        brute_force_dedup([row[1] for row in input_rows], 200),
    )
    actual = [(row.doc_id, outcome(row)) for row in result.collect()]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert "ReusedExchange" in support.get_executed_plan(result)
    assert remove_duplicate_substrings(support.no_documents(spark)).collect() == []
