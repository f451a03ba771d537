"""Test encoding and offsets against sentencepiece, with and without a character map."""

import hashlib
import os
from functools import cache
from pathlib import Path

import pytest
import sentencepiece
from hypothesis import example, given, settings
from hypothesis import strategies as st

from lanewise.llm.jobs import run_sentence_pieces
from lanewise.llm.piece_normalizer import Normalizer
from lanewise.llm.sentence_pieces import (
    DEFAULT_MODEL,
    PieceEncoder,
    decode_pieces,
    encode_pieces,
)
from tests.llm import support

# Whitespace variants, ligatures, full-width forms, combining marks and out-of-vocabulary characters.
TEXT_STRATEGY = st.text("  \t\n\x00 　​▁aeAﬁ①Ａ㍿΅̈각ｶﾞ😀𠜎<s>")


@cache
def model(rules: str | None = None) -> bytes:
    """Return the serialized default model, optionally with a built-in normalization rule set."""
    base_model = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
    if rules is None:
        return base_model
    spec = sentencepiece.SentencePieceNormalizer(
        rule_name=rules,
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=rules.startswith("nmt"),
    ).serialized_normalizer_spec()
    length_varint = bytes(
        [len(spec) & 127 | 128, len(spec) >> 7 & 127 | 128, len(spec) >> 14]
    )
    return base_model + b"\x1a" + length_varint + spec


@cache
def tools(rules: str | None = None):
    processor = sentencepiece.SentencePieceProcessor(model_proto=model(rules))
    return processor, Normalizer.of_model(model(rules)), PieceEncoder(model(rules))


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("rules", [None, "nmt_nfkc", "nfkc_cf"])
@settings(max_examples=400, deadline=None, database=None)
@given(text=TEXT_STRATEGY)
@example(text="")
@example(text="  ")
def test_ids_and_alignment_match_sentencepiece(rules, text):
    processor, normalizer, encoder = tools(rules)
    expected, expected_alignment = processor.normalize(text.encode(), with_offsets=True)
    normalized, alignment = normalizer.normalize(text.encode())
    assert normalized == expected
    assert not expected or alignment.tolist() == list(expected_alignment)
    ids, offsets = encoder.encode(text.encode())
    assert ids.tolist() == processor.encode(text, add_eos=True)
    assert len(offsets) == len(ids) + 1 and offsets.tolist() == sorted(offsets)
    assert offsets[-1] == alignment[-1]


def test_offsets_map_pieces_to_original_bytes():
    processor, _, encoder = tools("nmt_nfkc")
    text = "  Ｔhe   ﬁrst 𠜎 ".encode()
    ids, offsets = encoder.encode(text)
    spans = [text[start:end].decode() for start, end in zip(offsets, offsets[1:])]
    assert processor.id_to_piece(ids.tolist())[:3] == ["▁The", "▁first", "▁"]
    assert spans == ["Ｔhe", "   ﬁrst", " ", "", "", "", "𠜎", ""]


def test_report_matches_sentencepiece(spark, small_dir):
    processor = tools()[0]
    rows = support.index_by_id(run_sentence_pieces(spark, small_dir))
    for doc in support.read_sample_table(small_dir):
        ids = processor.encode(doc["text"], add_eos=True)
        expected = (
            len(ids),
            digest(" ".join(map(str, ids))),
            digest(processor.decode(ids)),
        )
        assert tuple(rows[doc["doc_id"]])[1:] == (*expected, len(doc["text"].encode()))


def test_edge_case_rows_round_trip(spark):
    rows = decode_pieces(encode_pieces(support.odd_documents(spark))).collect()
    assert [row.decoded for row in rows] == [
        row[1] or "" for row in support.edge_case_rows()
    ]
    assert [(row.ids, row.offsets) for row in rows if not row.text] == [
        ([2], [0, 0])
    ] * 3
    assert {row.start for row in rows} == {"mine"}
    assert decode_pieces(encode_pieces(support.no_documents(spark))).collect() == []


def test_null_ids_decode_to_empty_string(spark):
    ids = [None, *tools()[0].encode("two words")]
    encoded_df = spark.createDataFrame(
        [(None,), ([],), (ids,)], "ids array<int>"
    ).coalesce(1)
    assert [row.decoded for row in decode_pieces(encoded_df).collect()] == [
        "",
        "",
        "two words",
    ]
