"""Linear toxicity classifier over character n-grams scaled by naive Bayes log-count ratios.

Follows Wang and Manning, "Baselines and Bigrams" (2012). Each n-gram feature is multiplied by the
log ratio of its frequency in toxic and non-toxic text, and a regularised logistic regression is
fitted on the scaled features. Character n-grams need no word list, work in any language, and
generalise across inflections of a word.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm.common.batches import make_batched_udf
from lanewise.llm.common.sampling import sample_labeled_texts, with_sampling_columns

_SHORTEST, _LONGEST = 3, 6
_HASH_BITS = 22
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_CHARACTERS = 1 << 18
_ROW_BATCH_SIZE = 2_048
_NEWTON_STEPS = 30


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: the selected ``ngrams`` hashes, their logit weights and the bias."""

    ngrams: np.ndarray
    weights: np.ndarray
    bias: float

    @cached_property
    def _slots(self) -> np.ndarray:
        slots = np.zeros(1 << _HASH_BITS, np.min_scalar_type(len(self.ngrams)))
        slots[self.ngrams] = np.arange(1, len(self.ngrams) + 1)
        return slots

    def features(self, text: str | None) -> np.ndarray:
        """Return the sublinear term frequency of each model n-gram in the untruncated text."""
        counts = np.zeros(len(self.ngrams) + 1, np.int64)
        for hashes in _ngram_hashes(text):
            slots = self._slots.take(hashes)
            counts += np.bincount(slots[slots > 0], minlength=len(counts))
        return _sublinear_tf(counts[1:])

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        logits = np.array(
            [self.features(text) @ self.weights for text in texts.to_pylist()]
        )
        return pa.array(_sigmoid(logits + self.bias))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_sample_bytes: int = 24 << 20,
    max_ngrams: int = 1_000,
    penalty: float = 10.0,
) -> ToxicityModel:
    """Fit a classifier on ``docs`` joined by ``doc_id`` to the 0/1 ``toxic`` column of ``labels``.

    Training uses a sample of distinct, untruncated texts totalling at most ``max_sample_bytes``,
    half for each class. Up to ``max_ngrams`` of the most significant n-grams are selected, and
    ``penalty`` is the L2 regularisation strength. Class weights are balanced, so a score of 0.5
    means the evidence favours neither class.

    Null labels and ids are ignored, and a document with several labels is toxic if any of them is.
    If either class is missing, every text is scored as the smoothed fraction of toxic examples.
    """
    doc_labels = labels.where(F.col("toxic").cast("int").isin(0, 1)).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(F.col("toxic").cast("int")).alias("label"))
    candidates = with_sampling_columns(docs.select("doc_id", "text"))
    sample = sample_labeled_texts(
        candidates.drop("text").join(doc_labels, "doc_id"), max_sample_bytes, candidates
    )
    texts = sample["text"].to_pylist()
    is_toxic = sample["label"].to_numpy()
    if len(set(is_toxic)) < 2:
        odds = (is_toxic.sum() + 1) / (len(is_toxic) - is_toxic.sum() + 1)
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), math.log(odds))

    ngrams, ratios = log_count_ratios(texts, is_toxic, max_ngrams)
    naive_bayes = ToxicityModel(ngrams, ratios, 0.0)
    scaled_features = [
        _to_sparse(np.append(naive_bayes.features(text) * ratios, 1)) for text in texts
    ]
    *weights, bias = _fit_logistic_regression(
        scaled_features, len(ngrams) + 1, is_toxic, penalty
    )
    return ToxicityModel(ngrams, ratios * weights, bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add a ``score`` from 0 to 1, and ``predicted``: 1 if it is at least ``threshold``, else 0.

    Texts are never truncated, and a null or empty text scores the same as one with no known
    n-grams. Scoring reads only the text and needs no shuffle, so duplicate rows get identical
    results and empty input returns no rows. Existing columns with the same names are overwritten.
    """
    model_params = (model.ngrams, model.weights, model.bias)
    score_udf = make_batched_udf(lambda: ToxicityModel(*model_params).score, "double")
    scored = docs.withColumn("score", score_udf("text"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def log_count_ratios(
    texts: Sequence[str], labels: np.ndarray, max_ngrams: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed n-grams associated with toxic text and their naive Bayes log-count ratios.

    With so many n-grams, some correlate with a class by chance, so an n-gram is selected only if
    its likelihood-ratio statistic exceeds the log of the number of candidates. N-grams associated
    with non-toxic text are excluded, since harmless words should not offset an insult.
    """
    counts = np.zeros((2, 1 << _HASH_BITS), np.float32)
    doc_freq = np.zeros(1 << _HASH_BITS, "u4")
    for text, label in zip(texts, labels):
        ngrams, term_freq = np.unique(
            np.concatenate(list(_ngram_hashes(text))), return_counts=True
        )
        counts[label, ngrams] += _sublinear_tf(term_freq)
        doc_freq[ngrams] += 1
    ngrams = np.flatnonzero(doc_freq > 1)
    counts = counts[:, ngrams]
    totals = counts.sum(axis=1, keepdims=True, dtype=float) + 1
    class_shares = (totals / totals.sum()).astype(np.float32)
    statistic = 2 * (
        counts * np.log(np.maximum(counts, 1) / (class_shares * counts.sum(0)))
    ).sum(0)
    statistic *= counts[1] * class_shares[0] > counts[0] * class_shares[1]
    top_idx = np.argsort(-statistic, kind="stable")[:max_ngrams]
    top_idx = top_idx[statistic[top_idx] > math.log1p(len(ngrams))]
    clean_rate, toxic_rate = counts[:, top_idx] / class_shares + 1
    return ngrams[top_idx], np.log(toxic_rate / clean_rate).astype(float)


def _ngram_hashes(text: str | None) -> Iterator[np.ndarray]:
    """Yield n-gram hashes of the lowercased, whitespace-normalised text in bounded chunks."""
    normalised = f" {' '.join((text or '').lower().split())} "
    for start in range(0, len(normalised), _CHUNK_CHARACTERS):
        chunk = normalised[start : start + _CHUNK_CHARACTERS + _LONGEST - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        hashes = code_points * _HASH_MULTIPLIER
        chunk_hashes = []
        for size in range(2, _LONGEST + 1):
            hashes = (
                (hashes ^ (hashes >> 15))[:-1] + code_points[size - 1 :]
            ) * _HASH_MULTIPLIER
            if size >= _SHORTEST:
                chunk_hashes.append(hashes[:_CHUNK_CHARACTERS])
        yield np.concatenate(chunk_hashes) >> (32 - _HASH_BITS)


def _sublinear_tf(counts: np.ndarray) -> np.ndarray:
    return (counts > 0) + np.log(np.maximum(counts, 1))


def _to_sparse(row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    indices = np.flatnonzero(row).astype(np.int32)
    return indices, row[indices].astype(np.float32)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic_regression(
    rows: Sequence[tuple[np.ndarray, np.ndarray]],
    width: int,
    labels: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit sparse rows with Newton's method. The last column is a weakly regularised intercept."""
    sample_weights = (len(labels) / 2 / np.bincount(labels))[labels]
    penalties = np.append(np.full(width - 1, penalty), 1e-3)
    weights = np.zeros(width)
    for _ in range(_NEWTON_STEPS):
        gradient = penalties * weights
        hessian = np.diag(penalties)
        for start in range(0, len(rows), _ROW_BATCH_SIZE):
            batch = slice(start, start + _ROW_BATCH_SIZE)
            matrix = np.zeros((len(rows[batch]), width), np.float32)
            for dense_row, (indices, values) in zip(matrix, rows[batch]):
                dense_row[indices] = values
            probs = _sigmoid(matrix @ weights)
            gradient += (sample_weights[batch] * (probs - labels[batch])) @ matrix
            matrix *= np.sqrt(
                sample_weights[batch] * np.maximum(probs * (1 - probs), 1e-9)
            )[:, None]
            hessian += matrix.T @ matrix
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if step @ gradient < 1e-3:
            break
    return weights
