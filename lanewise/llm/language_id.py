"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its affixes, its character n-grams and its lexicon membership. Learned
transition weights model how likely the language is to change between words. A word shared by
several languages is thus resolved from context, while passages in another language are still
detected.

Labels are only available per document. The CRF is trained on synthetic sequences that concatenate
word spans from different documents, so every word has a known language.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm.chain_crf import forward_backward
from lanewise.llm.common.batches import (
    make_batched_udf,
    build_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    records,
    run_start_mask,
    iter_slice_bounds,
    to_utf8_bytes,
)
from lanewise.llm.common.rows import with_struct_fields
from lanewise.llm.common.sampling import sample_labeled_texts, with_sampling_columns
from lanewise.llm.common.words import TokenizedTexts, split_words
from lanewise.operators.relational import top_n_per_group

UNDETERMINED = "und"

_HASH_BITS = 18
_LONGEST_NGRAM, _LONGEST_AFFIX = 3, 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Punctuation stripped from the start and end of each word.
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡«»¿–—‘’“”„…"

_CHAINS_PER_STEP = 64
_RUNS_PER_CHAIN = 3
_LONGEST_RUN = 24
_LEARNING_RATE = 0.2
_SLICE_BYTES = 2 << 20

_RESULT_SCHEMA = """
    lang_pred string, score double,
    lang_spans array<struct<lang: string, first_word: long, n_words: long>>
"""


class _Features(NamedTuple):
    """Sparse word features, with one entry per occurrence of a feature in a word."""

    word: np.ndarray
    feature: np.ndarray
    n_words: int

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum the feature weights for each word and language."""
        sums = [
            np.bincount(self.word, lang_weights[self.feature], self.n_words)
            for lang_weights in weights
        ]
        return np.stack(sums, axis=1).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted CRF with one lexicon and one row of weights for each of its ``languages``."""

    languages: Sequence[str]
    lexicons: Sequence[pa.Array]
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, word_forms: pa.Array) -> _Features:
        """Extract hashed byte n-grams and affixes, plus one membership feature per lexicon."""
        encoded_words = to_utf8_bytes(word_forms)
        text = np.frombuffer(
            b" " + b" ".join(encoded_words) + b" " * _LONGEST_AFFIX, np.uint8
        )
        # Each word's range starts at its leading space and ends just before its trailing space.
        offsets = lengths_to_offsets(pc.binary_length(word_forms).to_numpy() + 1)
        word_ids = offsets_to_segment_ids(offsets)
        lengths = np.diff(offsets) - 1
        bytes_left = offsets[1:][word_ids] - np.arange(len(word_ids)) + 1

        entries, ngrams = [], np.ones(len(word_ids), np.uint32)
        for size in range(1, _LONGEST_AFFIX + 1):
            ngrams = (
                (ngrams ^ (ngrams >> 15)) + text[size - 1 :][: len(word_ids)]
            ) * _HASH_MULTIPLIER
            if 1 < size <= _LONGEST_NGRAM:
                entries.append(
                    (word_ids[bytes_left >= size], ngrams[bytes_left >= size])
                )
            eligible_ids = np.flatnonzero(lengths >= size)
            for affix_type, starts in (
                (1, offsets[eligible_ids] + 1),
                (2, offsets[eligible_ids + 1] - size),
            ):
                entries.append(
                    (eligible_ids, (ngrams[starts] + affix_type) * _HASH_MULTIPLIER)
                )
        entries = [(ids, hashes >> (32 - _HASH_BITS)) for ids, hashes in entries]
        for lexicon_id, lexicon in enumerate(self.lexicons):
            matched_ids = np.flatnonzero(pc.is_in(word_forms, lexicon))
            entries.append(
                (matched_ids, np.full(len(matched_ids), (1 << _HASH_BITS) + lexicon_id))
            )
        return _Features(*map(np.concatenate, zip(*entries)), len(word_forms))

    def predict(self, texts: pa.Array) -> pa.Array:
        """Compute the columns that ``identify_languages`` adds."""
        words, positions = _extract_alphabetic_words(texts)
        scores = self.features(words.vocabulary).scores(self.weights)
        posterior = forward_backward(
            scores[words.ids], self.transitions, words.offsets
        ).labels

        text_ids = offsets_to_segment_ids(words.offsets)
        lang_names = pa.array([*self.languages, UNDETERMINED])
        totals = np.stack(
            [
                np.bincount(text_ids, lang_probs, len(texts))
                for lang_probs in posterior.T
            ]
        )
        n_words = np.diff(words.offsets)
        predicted = lang_names.take(
            np.where(n_words > 0, totals.argmax(axis=0), len(self.languages))
        )
        score = np.clip(totals.max(axis=0) / np.maximum(n_words, 1), 0, 1)

        labels = posterior.argmax(axis=1)
        is_span_start = run_start_mask(text_ids, labels)
        span_starts = np.flatnonzero(is_span_start)
        span_ends = np.flatnonzero(np.roll(is_span_start, -1))
        spans = records(
            lang=lang_names.take(labels[span_starts]),
            first_word=positions[span_starts],
            n_words=positions[span_ends] - positions[span_starts] + 1,
        )
        return records(
            lang_pred=predicted,
            score=pc.if_else(pc.equal(predicted, UNDETERMINED), 0.0, score),
            lang_spans=build_list_array(
                np.bincount(text_ids[span_starts], minlength=len(texts)), spans
            ),
        )


def fit_language_model(
    labeled_df: DataFrame,
    max_sample_bytes: int = 8 << 20,
    lexicon_size: int = 1_000,
    steps: int = 120,
    seed: int = 0,
) -> LanguageModel:
    """Train a language identification model on the rows that have both ``text`` and ``lang``.

    Each language's lexicon holds its ``lexicon_size`` most frequent words, counted over all its
    documents. The weights are fitted on a sample of whole documents totaling at most
    ``max_sample_bytes``, using ``steps`` steps of AdaGrad on the conditional likelihood. Without
    usable training data, the model always predicts ``und``.
    """
    labeled_df = labeled_df.select(F.col("lang").alias("label"), "text").where(
        F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    sample = sample_labeled_texts(with_sampling_columns(labeled_df), max_sample_bytes)
    languages = sorted(set(sample["label"].to_pylist())) or [UNDETERMINED]
    top_words = _get_top_words(labeled_df, lexicon_size)
    model = LanguageModel(
        languages,
        [
            top_words.filter(pc.field("label") == lang)["word"].combine_chunks()
            for lang in languages
        ],
        np.zeros((len(languages), (1 << _HASH_BITS) + len(languages)), np.float32),
        np.zeros((len(languages), len(languages)), np.float32),
    )
    if len(languages) > 1:
        words, _ = _extract_alphabetic_words(sample["text"].combine_chunks())
        labels = pc.index_in(sample["label"], pa.array(languages)).to_numpy()
        _train_crf(
            model,
            words,
            labels[offsets_to_segment_ids(words.offsets)],
            steps,
            np.random.RandomState(seed),
        )
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans`` to each document, without a shuffle.

    All words containing a letter form a single sequence, regardless of length. The prediction is
    the language with the largest expected share of those words, and the score is that share; ties
    go to the first language by name. Spans are runs of one language, given as zero-based positions
    of whitespace-delimited words.

    A text that is null or has no letters gets ``und``, a score of 0 and no spans. Results depend
    only on the text, so duplicate rows get identical results. Empty input produces empty output.
    The added columns overwrite existing columns of the same name.
    """
    # The broadcast is about 1 MB per language, regardless of corpus size.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    predict_udf = make_batched_udf(
        lambda: LanguageModel(**broadcast_model.value).predict,
        _RESULT_SCHEMA,
        _SLICE_BYTES,
    )
    return with_struct_fields(docs, predict_udf("text"))


def _extract_alphabetic_words(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the lowercased, trimmed words containing a letter, and their positions in each text."""
    words = split_words(texts)
    word_forms = pc.utf8_trim(
        pc.utf8_lower(words.vocabulary), _PUNCTUATION
    ).dictionary_encode()
    has_letter = pc.match_substring_regex(word_forms.dictionary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    ids = word_forms.indices.to_numpy()[words.ids]
    mask = has_letter[ids]
    positions = (
        np.arange(len(ids)) - words.offsets[offsets_to_segment_ids(words.offsets)]
    )
    return (
        TokenizedTexts(
            ids[mask], word_forms.dictionary, lengths_to_offsets(mask)[words.offsets]
        ),
        positions[mask],
    )


def _get_top_words(labeled_df: DataFrame, top_n: int) -> pa.Table:
    """Return the ``top_n`` most frequent words per label, pre-aggregating within each task."""

    def count_words(batches):
        for batch in batches:
            for label in batch["label"].unique():
                texts = batch["text"].filter(pc.equal(batch["label"], label))
                partial_counts = []
                for start, end in iter_slice_bounds(texts):
                    words, _ = _extract_alphabetic_words(texts[start:end])
                    counts = np.bincount(words.ids, minlength=len(words.vocabulary))
                    partial_counts.append(
                        pa.table({"word": words.vocabulary, "n": counts}).filter(
                            counts > 0
                        )
                    )
                totals = pa.concat_tables(partial_counts).group_by(
                    "word", use_threads=False
                )
                totals = totals.aggregate([("n", "sum")]).select(["word", "n_sum"])
                yield from totals.append_column(
                    "label", pa.repeat(label, len(totals))
                ).to_batches()

    counts_df = labeled_df.mapInArrow(
        count_words, "word string, n_sum long, label string"
    )
    totals_df = counts_df.groupBy("label", "word").agg(F.sum("n_sum").alias("uses"))
    return top_n_per_group(
        totals_df, ["label"], [F.desc("uses"), "word"], top_n
    ).toArrow()


def _train_crf(
    model: LanguageModel,
    words: TokenizedTexts,
    labels: np.ndarray,
    steps: int,
    rng: np.random.RandomState,
) -> None:
    """Train in place with AdaGrad; the gradient is observed minus expected feature counts."""
    identity = np.eye(len(model.languages), dtype=np.float32)
    squared_grad_sums = [
        np.full_like(param, 1.0) for param in (model.weights, model.transitions)
    ]
    label_order = np.argsort(labels, kind="stable")
    label_offsets = np.unique(lengths_to_offsets(np.bincount(labels)))
    for _ in range(steps):
        indices, offsets = _sample_training_chains(label_offsets, rng)
        indices = label_order[indices]
        observed = identity[labels[indices]]
        features = model.features(words.vocabulary.take(words.ids[indices]))
        expected = forward_backward(
            features.scores(model.weights), model.transitions, offsets
        )

        feature_ids, inverse = np.unique(features.feature, return_inverse=True)
        errors = (observed - expected.labels)[features.word]
        gradient = np.stack(
            [np.bincount(inverse, lang_errors) for lang_errors in errors.T]
        )
        squared_grad_sums[0][:, feature_ids] += gradient**2
        model.weights[:, feature_ids] += (
            _LEARNING_RATE * gradient / np.sqrt(squared_grad_sums[0][:, feature_ids])
        )

        successors = np.flatnonzero(~run_start_mask(offsets_to_segment_ids(offsets)))
        gradient = (
            observed[successors - 1].T @ observed[successors] - expected.transitions
        )
        squared_grad_sums[1] += gradient**2
        model.transitions[:] += gradient / np.sqrt(squared_grad_sums[1])


def _sample_training_chains(
    label_offsets: np.ndarray, rng: np.random.RandomState
) -> tuple[np.ndarray, np.ndarray]:
    """Sample sequences of word spans, each from a random language's ``label_offsets`` range."""
    lang_ids = rng.randint(
        len(label_offsets) - 1, size=_CHAINS_PER_STEP * _RUNS_PER_CHAIN
    )
    starts = rng.randint(label_offsets[lang_ids], label_offsets[lang_ids + 1])
    lengths = rng.randint(1, _LONGEST_RUN + 1, len(starts))
    lengths = np.minimum(lengths, label_offsets[lang_ids + 1] - starts)
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
    return indices, offsets[::_RUNS_PER_CHAIN]
