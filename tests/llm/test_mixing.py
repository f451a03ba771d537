"""Test source mixing against reference implementations of budget allocation and Pareto sampling."""

import random
from collections import Counter
from itertools import cycle

import numpy as np
import pytest

from lanewise.llm.common.rows import row_key, uniform
from lanewise.llm.jobs import TRAINING_MIX, run_source_mix
from lanewise.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.llm import support
from tests.llm.support import index_by_id, documents, split_words


def reference_mix_targets(
    source_sizes: dict[str | None, int],
) -> dict[str | None, float]:
    """Compute the training mix targets by repeatedly redistributing the excess of capped sources."""
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda name: (name is None, name)),
            cycle([3, 1, 2]),
        )
    )
    targets, remaining_budget = {}, 1.5 * sum(source_sizes.values())
    while True:
        allocations = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [
            name for name in weights if allocations[name] > 2 * source_sizes[name]
        ]
        if not capped_sources:
            return targets | allocations
        for name in capped_sources:
            targets[name], remaining_budget = (
                2 * source_sizes[name],
                remaining_budget - 2 * source_sizes[name],
            )
            del weights[name]


def assert_valid_mix(planned_docs: list[tuple]) -> None:
    """Check each document's ``(source, text, result row)`` against the reference sizes and targets."""
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for source, text, row in planned_docs:
        source_sizes[source] += len(split_words(text))
        sampled_sizes[source] += row.taken
        max_doc_sizes[source] = max(max_doc_sizes[source], row.size)
    targets = reference_mix_targets(source_sizes)
    for source, text, row in planned_docs:
        assert (row.size, row.source_size) == (
            len(split_words(text)),
            source_sizes[source],
        )
        assert row.target == pytest.approx(targets[source])
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 2
        assert (
            abs(sampled_sizes[source] - row.target)
            <= 0.002 * row.target + max_doc_sizes[source]
        )


def test_report_meets_source_targets(spark, medium_dir):
    result_df = run_source_mix(spark, medium_dir)
    rows = index_by_id(result_df)
    docs = support.read_sample_table(medium_dir)
    assert_valid_mix(
        [(doc["source"], doc["text"], rows[doc["doc_id"]]) for doc in docs]
    )
    assert "Python" not in support.get_executed_plan(result_df)


def test_sample_has_fixed_size_and_follows_pareto_ranking(spark):
    rng = random.Random(0)
    texts = ["w " * rng.choice([1, 4, 16]) for _ in range(3_000)] + ["w " * 2_000]
    key = row_key("doc_id", "text", "source")
    docs_df = documents(spark, texts).withColumn("u", uniform(key, seed=5))
    config = MixConfig({"web": 1}, budget=1.5, tolerance=1.0, seed=5)
    rows = plan_mix(docs_df.repartition(7), config).collect()
    rows.sort(
        key=lambda row: row.u / (1 - row.u) * (1 - row.probability) / row.probability
    )
    sample_size = round(sum(row.probability for row in rows))
    assert [row.copies for row in rows] == [2] * sample_size + [1] * (
        len(rows) - sample_size
    )
    assert sum(row.probability * row.size for row in rows) == pytest.approx(
        rows[0].source_size / 2
    )
    probability_by_size = {row.size: row.probability for row in rows}
    assert probability_by_size[2_000] == 1 and probability_by_size[16] == pytest.approx(
        4 * probability_by_size[1]
    )
    for n_words, probability in probability_by_size.items():
        sampled_fraction = np.mean(
            [row.copies - 1 for row in rows if row.size == n_words]
        )
        assert sampled_fraction == pytest.approx(probability, abs=0.04)


def test_emits_planned_copies_and_drops_unlisted_sources(spark):
    docs_df = documents(
        spark, ["a b"] * 30, ["small"] * 5 + ["large"] * 20 + ["other"] * 5
    )
    mixed_df = mix_sources(docs_df, MixConfig({"small": 3, "large": 1}, budget=0.6))
    assert mixed_df.columns == docs_df.columns
    copies_per_doc = Counter((row.source, row.doc_id) for row in mixed_df.collect())
    copies_histogram = Counter((source, n) for (source, _), n in copies_per_doc.items())
    assert copies_histogram == {("small", 2): 5, ("large", 1): 8}


def test_plan_mix_handles_edge_case_rows(spark):
    rows = plan_mix(support.odd_documents(spark), TRAINING_MIX).collect()
    assert len(rows) == len(support.edge_case_rows()) and {row.key for row in rows} == {
        "mine"
    }
    assert_valid_mix([(row.source, row.text, row) for row in rows])
    assert plan_mix(support.no_documents(spark), TRAINING_MIX).collect() == []
    [row] = plan_mix(documents(spark, [None]), TRAINING_MIX).collect()
    assert (row.size, row.source_size, row.target, row.taken) == (0, 0, 0, 0)
