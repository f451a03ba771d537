"""Test the corpus pipeline stage by stage and end to end. The credential in this file is fake."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import support
from tests.llm.support import documents, generate_text


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = [generate_text(i, 120) for i in range(20)]
    bad_texts = [
        "too short",
        "again and " * 60,
        clean_texts[0],
        f"{clean_texts[1]} more",
    ]
    texts = [*clean_texts, *bad_texts, f"{generate_text(50, 119)} password=h7Gk2pQz"]
    docs_df = documents(spark, texts)
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        stage_outputs[name] = sorted(docs_df.collect())
    ids = {name: [row.doc_id for row in rows] for name, rows in stage_outputs.items()}

    assert ids["quality_rules"] == [*range(20), 22, 23, 24]
    assert ids["minhash_near_dedup"] == ids["secret_scans"] == [*range(20), 24]
    assert [row.text for row in stage_outputs["secret_scans"]] == [
        *clean_texts,
        f"{generate_text(50, 119)} [REDACTED]",
    ]
    assert set(Counter(ids["source_mix"]).values()) == {1, 2} and len(
        ids["source_mix"]
    ) in (31, 32)
    assert ids["sentence_pieces"] == ids["source_mix"]
    assert all(
        row.lossless and len(row.ids) == row.n_tokens
        for row in stage_outputs["sentence_pieces"]
    )


@pytest.mark.parametrize(
    "table, kept", [("odd_documents", {None, 1, 2, 8}), ("no_documents", set())]
)
def test_pipeline_handles_edge_case_and_empty_tables(spark, tmp_path, table, kept):
    getattr(support, table)(spark).write.parquet(f"{tmp_path}/documents.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in rows} == kept
    assert all(
        row[name] == "mine" for row in rows for name in support.CONFLICTING_COLUMN_NAMES
    )
