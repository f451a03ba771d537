"""Test CRF inference against brute force, and language identification on held-out and mixed text."""

import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from lanewise.llm.chain_crf import forward_backward
from lanewise.llm.jobs import run_language_id
from lanewise.llm.language_id import fit_language_model, identify_languages
from tests.llm import support
from tests.llm.support import index_by_id, documents, generate_text

# Two synthetic languages that share the syllable "ma".
SYLLABLES = {"north": "kro brö zun hak ma", "south": "li ela oi sí ma"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(i, 200, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for i in range(10)
    ]
    return fit_language_model(
        spark.createDataFrame(rows, "text string, lang string").coalesce(2)
    )


def test_forward_backward_matches_brute_force_marginals():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 2, 2, 7, 8, 11])
    scores = rng.normal(size=(11, 3)) * 3
    transitions = rng.normal(size=(3, 3))
    expected_labels = np.zeros((11, 3))
    expected_transitions = np.zeros((3, 3))
    for start, end in pairwise(offsets):
        paths = [np.array(path, int) for path in product(range(3), repeat=end - start)]
        positions = np.arange(start, end)
        weights = np.exp(
            [
                scores[positions, p].sum() + transitions[p[:-1], p[1:]].sum()
                for p in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            expected_labels[positions, path] += probability
            np.add.at(expected_transitions, (path[:-1], path[1:]), probability)
    posterior = forward_backward(scores, transitions, offsets)
    assert np.allclose(posterior.labels, expected_labels) and np.allclose(
        posterior.transitions, expected_transitions
    )


def test_detects_language_switches_and_labels_shared_words_from_context(spark, model):
    north = "Krobrö zunhak ma hakkro, brözun!"
    south = "Liela oisí ma elaoi sílioi"
    rows = index_by_id(
        identify_languages(documents(spark, [f"{north} 42 {south} {north}"]), model)
    )
    expected_spans = [("north", 0, 5), ("south", 6, 5), ("north", 11, 5)]
    assert [tuple(span) for span in rows[0].lang_spans] == expected_spans
    assert (rows[0].lang_pred, rows[0].score) == (
        "north",
        pytest.approx(2 / 3, abs=0.03),
    )
    assert np.diag(model.transitions).min() > np.diag(model.transitions[::-1]).max()


def test_predicts_held_out_documents_without_label_leakage(spark, medium_dir, tmp_path):
    rows = index_by_id(run_language_id(spark, medium_dir))
    docs = support.read_sample_table(medium_dir)
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0]
    held_out_ids = [doc["doc_id"] for doc in held_out]
    assert {row.doc_id for row in rows.values() if row.held_out} == set(held_out_ids)
    assert (
        np.mean([rows[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out])
        >= 0.97
    )
    assert all(0 <= row.score <= 1 for row in rows.values())

    corrupted_lang = F.when(F.col("doc_id").isin(held_out_ids), "xx").otherwise(
        F.col("lang")
    )
    relabelled_df = spark.read.parquet(f"{medium_dir}/documents.parquet").withColumn(
        "lang", corrupted_lang
    )
    relabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert index_by_id(run_language_id(spark, str(tmp_path))) == rows


def test_fit_and_predict_handle_edge_case_rows(spark, model):
    docs_df = support.odd_documents(spark)
    for fitted_model, languages in (
        (model, set(SYLLABLES)),
        (fit_language_model(docs_df), {"en"}),
    ):
        rows = identify_languages(docs_df, fitted_model).collect()
        assert len(rows) == len(support.edge_case_rows()) and {
            row.key for row in rows
        } == {"mine"}
        for row in rows:
            is_undetermined = (row.lang_pred, row.score, row.lang_spans) == (
                "und",
                0,
                [],
            )
            assert (
                row.lang_pred in languages
                if support.split_words(row.text)
                else is_undetermined
            )
    rows = index_by_id(
        identify_languages(documents(spark, ["12 + 3 = 😀", "語"]), model)
    )
    assert rows[0].lang_pred == "und" and rows[1].lang_pred in SYLLABLES


def test_predicts_undetermined_without_training_data(spark):
    empty_df = support.no_documents(spark)
    model = fit_language_model(empty_df)
    assert identify_languages(empty_df, model).collect() == []
    [row] = identify_languages(documents(spark, ["some words"]), model).collect()
    assert (row.lang_pred, row.score) == ("und", 0)
