"""Test quality metrics against a Python reference, and compression thresholds on synthetic text."""

import base64
import math
import random
from collections import Counter

import numpy as np
import pytest
import zstandard

from lanewise.llm.jobs import run_quality_rules
from lanewise.llm.quality import assess_quality, calibrate_rules, drop_low_quality
from tests.llm import support
from tests.llm.support import index_by_id, documents, generate_text, split_words

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def counted_plainly(text: str | None) -> tuple:
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(5)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 10 or 100 * n_repeat_words > 20 * len(words),
    )


def get_base_metrics(row) -> tuple:
    return tuple(row[name] for name in BASE_METRIC_COLUMNS)


def test_report_matches_reference_and_keeps_high_quality_text(spark, medium_dir):
    rows = index_by_id(run_quality_rules(spark, medium_dir))
    for doc in support.read_sample_table(medium_dir):
        assert get_base_metrics(rows[doc["doc_id"]]) == counted_plainly(doc["text"])
    labels = support.read_sample_table(medium_dir, "labels")
    high_quality = [rows[label["doc_id"]] for label in labels if label["quality"]]
    assert all(row.kept != row.base_failed for row in high_quality)
    low_quality = [rows[label["doc_id"]] for label in labels if not label["quality"]]
    assert np.mean([row.kept for row in low_quality if not row.base_failed]) < 0.5


def test_base_metrics_at_threshold_boundaries(spark):
    filler = " ".join(f"w{i}" for i in range(40))
    texts = [
        f"a b c d e {filler} a b c d e",
        f"a b c d e {filler[3:]} a b c d e",
        "a a a a a a",
        "é😀 x\x1fy <#> \n\n \n \nline\nline\nline\r\nline",
        "1 2 3 4 5 6 7 8 9",
        "1 2 3 4 5 6 7 8 9 10",
    ]
    rows = index_by_id(assess_quality(documents(spark, texts)))
    assert [get_base_metrics(rows[i]) for i in range(6)] == list(
        map(counted_plainly, texts)
    )
    assert [rows[i].kept for i in (0, 1, 4, 5)] == [True, False, False, True]


def test_compression_thresholds_reject_text_that_passes_base_rules(spark):
    rng = random.Random(0)
    noise = base64.encodebytes(rng.randbytes(6_000)).decode()
    template = "\n".join(
        f"status=ok;host=node-alpha;path=/srv/data;n={i}" for i in range(200)
    )
    long_range_repeats = " ".join(
        generate_text(1, 500).replace(" ", "_") + str(i) for i in range(20)
    )
    texts = [
        generate_text(0, 12),
        generate_text(0, 3_000),
        noise,
        template,
        long_range_repeats,
        generate_text(0, 2_500) + noise,
    ]
    rows = index_by_id(assess_quality(documents(spark, texts)))
    assert not any(row.base_failed for row in rows.values())
    expected_reasons = [
        None,
        None,
        "incompressible",
        "repetitive",
        "repetitive",
        "bad_chunks",
    ]
    assert [rows[i].reason for i in range(6)] == expected_reasons
    assert sorted(index_by_id(drop_low_quality(documents(spark, texts)))) == [0, 1]


def page(seed: int, separator: str = " ") -> str:
    """Generate 2,048 bytes of synthetic prose, the midpoint of length bucket 22."""
    return generate_text(seed, 600).replace(" ", separator)[:2_048]


def test_floor_is_derived_from_quartiles_and_rejects_padded_text(spark):
    clean = [page(i) for i in range(60)]
    ratios = [
        round(len(zstandard.compress(text.encode(), 3)) / 2_048, 3) for text in clean
    ]
    q1, median, q3 = np.quantile(ratios, [0.25, 0.5, 0.75])
    floors = calibrate_rules(documents(spark, clean), min_margin=0).floors
    assert floors == {(1, 22): pytest.approx(median - 3.5 * (q3 - q1) / 1.349)}

    docs = documents(spark, [*clean, page(60, "### ")])
    assert len(index_by_id(drop_low_quality(docs))) == 61
    assert sorted(index_by_id(drop_low_quality(docs, calibrate_rules(docs)))) == list(
        range(60)
    )


def test_calibration_keeps_clean_text_despite_near_duplicates_and_mixed_scripts(spark):
    varied_text = generate_text(
        0, 600, "ta ne ri so ku me an lo vi ed or ush by fa gi ho ju pe qua wy xe zo"
    )
    near_duplicates = [f"{varied_text[:2_040]} {i}" for i in range(300)]
    cyrillic = generate_text(0, 600, "та не ри со ку ме")[:1_110]
    assert round(2 * math.log2(len(cyrillic.encode()))) == 22
    docs = documents(spark, [*map(page, range(60)), *near_duplicates, cyrillic])
    rules = calibrate_rules(docs)
    rows = index_by_id(assess_quality(docs, rules))
    assert rows[360].compression_ratio < rules.floors[1, 22]
    assert rows[0].compression_ratio < 0.92 * rows[60].compression_ratio
    assert all(row.kept for row in rows.values())


def test_calibration_on_mostly_short_texts_rejects_long_padded_text_and_keeps_long_prose(
    spark,
):
    # Synthetic data: prose, and text of the same length deliberately padded with symbols.
    clean, padded = (
        generate_text(60, 9_000)[:45_000],
        generate_text(61, 9_000).replace(" ", "### ")[:45_000],
    )
    short_texts = [page(i) for i in range(60)]
    docs = documents(spark, [*short_texts, clean, padded, padded])
    assert drop_low_quality(docs).count() == 63
    for long_texts in ([clean, padded, padded], [padded], []):
        rows = index_by_id(
            assess_quality(
                docs, calibrate_rules(documents(spark, short_texts + long_texts))
            )
        )
        assert [rows[i].reason for i in range(63)] == [None] * 61 + ["repetitive"] * 2


def test_floor_applies_at_both_length_bucket_boundaries(spark):
    # Synthetic data: prose and deliberately padded text at the boundaries of length bucket 22.
    boundary_texts = [
        generate_text(60, 600).replace(" ", separator)[:n]
        for separator in (" ", "### ")
        for n in (1_730, 2_430)
    ]
    rules = calibrate_rules(documents(spark, [page(i) for i in range(60)]))
    rows = index_by_id(assess_quality(documents(spark, boundary_texts), rules))
    assert [rows[i].reason for i in range(4)] == [
        None,
        None,
        "repetitive",
        "repetitive",
    ]


def make_partly_padded_text(seed: int, n_padded: int) -> str:
    """Concatenate ten synthetic pages, ``n_padded`` of which are deliberately padded."""
    return "".join(
        page(seed + i, "### " if 3 <= i < 3 + n_padded else " ") for i in range(10)
    )


def test_chunk_check_detects_padding_missed_by_document_level_ratio(spark):
    texts = [
        make_partly_padded_text(100, 4),
        make_partly_padded_text(200, 3),
        make_partly_padded_text(300, 0),
    ]
    docs = documents(spark, [*texts, *map(page, range(60))])
    rows = index_by_id(assess_quality(docs, calibrate_rules(docs)))
    assert [rows[i].bad_chunk_share for i in range(3)] == [0.4, 0.3, 0]
    assert [rows[i].reason for i in range(63)] == ["bad_chunks"] + [None] * 62


def test_chunk_calibration_needs_no_short_texts_and_is_not_skewed_by_one_long_text(
    spark,
):
    # Synthetic data: a deliberately padded text with more chunks than all the others combined.
    long_padded = "".join(page(1_000 + i, "### ") for i in range(400))
    clean = [make_partly_padded_text(10 * i, 0) for i in range(30)]
    docs = documents(spark, [long_padded, make_partly_padded_text(500, 4), *clean])
    rows = index_by_id(assess_quality(docs, calibrate_rules(docs)))
    assert not any(row.base_failed for row in rows.values())
    assert [rows[i].bad_chunk_share for i in range(32)] == [1, 0.4] + [0] * 30
    assert [rows[i].kept for i in range(32)] == [False] * 2 + [True] * 30


def test_calibration_handles_edge_case_rows_and_sparse_buckets(spark):
    docs = support.odd_documents(spark)
    assert calibrate_rules(support.no_documents(spark)).floors == {}
    pooled_rules = calibrate_rules(docs)
    assert (
        pooled_rules.floors.keys() == calibrate_rules(docs, min_texts=1).floors.keys()
    )
    assert (
        min(pooled_rules.floors.values()) > 0.25
        and drop_low_quality(docs, pooled_rules).count() == 6
    )
    rules = calibrate_rules(docs, min_texts=1)
    assert rules.floors and drop_low_quality(docs, rules).count() == 6


def test_edge_case_rows_are_assessed_independently(spark):
    docs = support.odd_documents(spark)
    result = assess_quality(docs)
    rows = result.collect()
    assert [get_base_metrics(row) for row in rows] == [
        counted_plainly(r[1]) for r in support.edge_case_rows()
    ]
    assert {row.key for row in rows} == {
        "mine"
    } and "Exchange" not in support.get_executed_plan(result)
    assert {row.reason for row in rows if not row.n_words} == {"too_few_words"}
    assert [row.kept for row in drop_low_quality(docs).collect()] == ["mine"] * 6
    assert assess_quality(support.no_documents(spark)).collect() == []
