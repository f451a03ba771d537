"""Test the toxicity classifier on held-out documents and hand-computed log-count ratios."""

import math
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from lanewise.llm.common.sampling import sample_labeled_texts, with_sampling_columns
from lanewise.llm.jobs import run_toxicity
from lanewise.llm.toxicity import fit_toxicity_model, log_count_ratios, score_toxicity
from tests.llm import support
from tests.llm.support import index_by_id, documents, generate_text
from tests.support import make_incompressible_text, measure_shuffle_bytes

LABELS_SCHEMA = "doc_id long, toxic int"


def test_toxic_ngram_gets_smoothed_log_count_ratio():
    # Each text has a single n-gram, " a " or " b ", so each class holds half of the total count.
    ngrams, ratios = log_count_ratios(
        ["a"] * 5 + ["b"] * 5, np.repeat([1, 0], 5), max_ngrams=10
    )
    assert len(ngrams) == 1 and ratios == pytest.approx([math.log(11)])


def test_classifies_held_out_documents(spark, large_dir):
    rows = index_by_id(run_toxicity(spark, large_dir))
    for doc_id, row in rows.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    labels = [
        row
        for row in support.read_sample_table(large_dir, "labels")
        if rows[row["doc_id"]][1]
    ]

    def flagged_rate(**filters: int) -> float:
        return np.mean(
            [
                rows[r["doc_id"]].predicted
                for r in labels
                if filters.items() <= r.items()
            ]
        )

    # About half of the low-quality documents labeled toxic no longer contain any toxic word.
    assert flagged_rate(toxic=1, quality=1) >= 0.98 and flagged_rate(toxic=1) >= 0.9
    assert flagged_rate(toxic=0) <= 0.005


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    rows = index_by_id(run_toxicity(spark, small_dir))
    is_held_out = F.col("doc_id").isin(
        [row.doc_id for row in rows.values() if row.held_out]
    )
    flipped_label = F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels = spark.read.parquet(f"{small_dir}/labels.parquet").withColumn(
        "toxic", flipped_label
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    assert index_by_id(run_toxicity(spark, str(tmp_path))) == rows


def test_detects_unseen_word_forms_at_end_of_long_text(spark):
    # "grobfex" is an insult made up for this test.
    texts = [generate_text(i, 60) + " grobfex grobfexer" * (i % 2) for i in range(80)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)], LABELS_SCHEMA)
    model = fit_toxicity_model(documents(spark, texts), labels)
    unseen_texts = [
        generate_text(99, 70_000),
        generate_text(99, 70_000) + " GROBFEXISH, you grobfexes",
    ]
    rows = index_by_id(score_toxicity(documents(spark, unseen_texts), model))
    assert (rows[0].predicted, rows[1].predicted) == (0, 1)


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(1, 0)],
        [(1, 0), (1, 1), (2, 0), (5, 1), (6, None), (None, 1), (8, 0), (9, 7)],
    ],
)
def test_edge_case_rows_and_labels_produce_valid_scores(spark, labels):
    docs = support.odd_documents(spark)
    model = fit_toxicity_model(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA).coalesce(1)
    )
    rows = score_toxicity(docs, model).collect()
    assert len(rows) == len(support.edge_case_rows()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert rows[0] == rows[1] and rows[0].kept == "mine"
    assert len({row.score for row in rows if not support.split_words(row.text)}) == 1
    assert score_toxicity(support.no_documents(spark), model).collect() == []


def test_imbalanced_labels_do_not_trigger_full_corpus_shuffle(
    spark, tmp_path, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    texts = [make_incompressible_text(i) for i in range(1000)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame(
        [(i, int(i < 5)) for i in range(1000)], LABELS_SCHEMA
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark, tmp_path, lambda: fit_toxicity_model(docs, labels, 50_000)
    )
    assert shuffle_bytes < sum(map(len, texts)) / 4


def test_fetching_texts_after_sampling_returns_same_sample(spark):
    docs = with_sampling_columns(
        documents(spark, [None, "", *(generate_text(i % 60, 30) for i in range(198))])
    )
    labels = spark.range(150).selectExpr("id AS doc_id", "int(id % 7 = 0) AS label")
    labeled_df = docs.join(labels, "doc_id")
    expected = sample_labeled_texts(labeled_df, 8_000).to_pylist()
    assert {row["label"] for row in expected} == {0, 1}
    assert (
        sample_labeled_texts(labeled_df.drop("text"), 8_000, docs).to_pylist()
        == expected
    )
