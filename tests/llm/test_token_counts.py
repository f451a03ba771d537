"""Test incremental token counts against re-encoding the full text."""

import base64
import os
from functools import cache
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from lanewise.llm import token_counts
from lanewise.llm.jobs import run_token_counts
from lanewise.llm.secret_scan import redact_secrets
from lanewise.llm.token_counts import TokenCounter, apply_edits, count_tokens
from tests.llm import support

TEXT_STRATEGY = st.lists(
    st.sampled_from([*"   \n\t '.,。17語😀", "s", "ll", "the", "re"])
).map("".join)
EDITS_SCHEMA = "array<struct<start: long, end: long, replacement: string>>"


@cache
def ranks_file() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], token_counts.DEFAULT_RANKS).read_bytes()


@cache
def library() -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, ranks_file().splitlines())
    }
    pattern = token_counts.PRE_TOKENIZER_PATTERN
    return tiktoken.Encoding(
        "whole", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def counter(leaf_chars: int) -> TokenCounter:
    return TokenCounter(ranks_file(), leaf_chars)


def reference_token_count(text: str | None) -> int:
    return len(library().encode_ordinary(text or ""))


@settings(max_examples=500, deadline=None, database=None)
@given(text=TEXT_STRATEGY, leaf_chars=st.sampled_from([1, 4]), data=st.data())
def test_tree_counts_stay_exact_after_arbitrary_edits(text, leaf_chars, data):
    tree = counter(leaf_chars).tree(text)
    for _ in range(3):
        assert (tree.chars[1], tree.tokens[1]) == (
            len(text),
            reference_token_count(text),
        )
        offsets = sorted(
            data.draw(st.lists(st.integers(0, len(text)), min_size=2, max_size=8))
        )
        edits = [
            (start, end, data.draw(TEXT_STRATEGY))
            for start, end in zip(offsets[::2], offsets[1::2])
        ]
        expected = text
        for start, end, replacement in reversed(edits):
            expected = expected[:start] + replacement + expected[end:]
        text, _ = counter(leaf_chars).edit(text, tree, edits)
        assert text == expected
    assert tree.tokens[1] == reference_token_count(text)


def test_small_edits_reencode_only_a_fraction_of_long_text():
    text = support.generate_text(0, 50_000)
    tree = counter(256).tree(text)
    edits = [(9_000, 9_004, "new"), (200_000, 200_000, "!")]
    edited_text, n_reencoded = counter(256).edit(text, tree, edits)
    assert n_reencoded < 1_200 and tree.tokens[1] == reference_token_count(edited_text)


def test_report_matches_reference_before_and_after_redaction(spark, medium_dir):
    rows = support.index_by_id(run_token_counts(spark, medium_dir))
    redacted_rows = support.index_by_id(
        redact_secrets(spark.read.parquet(f"{medium_dir}/documents.parquet"))
    )
    for doc in support.read_sample_table(medium_dir):
        row, redacted_text = rows[doc["doc_id"]], redacted_rows[doc["doc_id"]].text
        assert row.n_tokens == reference_token_count(doc["text"])
        assert row.n_tokens_redacted == reference_token_count(redacted_text)
        assert (
            (row.n_edits > 0) == (row.n_reencoded > 0) == (redacted_text != doc["text"])
        )
    assert any(row.n_edits for row in rows.values())


def test_stored_trees_handle_edge_case_edits(spark, tmp_path):
    cases = [
        ("one two", None, "one two"),
        (None, [], None),
        (None, [(0, 0, "a"), (0, 0, " b")], "a b"),
        ("one two", [None, (None, 2, "x"), (3, None, ","), (4, 99, None)], "one, "),
        ("one two", [(2, 5, "B"), (-4, 3, "A")], "ABwo"),
    ]
    docs = spark.createDataFrame(
        cases, f"text string, edits {EDITS_SCHEMA}, expected string"
    ).coalesce(1)
    count_tokens(docs).write.parquet(f"{tmp_path}/counted")
    stored_df = spark.read.parquet(f"{tmp_path}/counted")
    for row in apply_edits(stored_df).collect():
        assert (row.text, row.n_tokens) == (
            row.expected,
            reference_token_count(row.expected),
        )
    with pytest.raises(PythonException, match="has changed since"):
        apply_edits(stored_df.withColumn("text", F.lit("other"))).collect()


def test_edge_case_rows_are_counted_independently(spark):
    rows = count_tokens(support.odd_documents(spark)).collect()
    assert [row.n_tokens for row in rows] == [
        reference_token_count(row[1]) for row in support.edge_case_rows()
    ]
    assert {row.size for row in rows} == {"mine"}
    assert count_tokens(support.no_documents(spark)).collect() == []
