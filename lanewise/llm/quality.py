"""Quality filters based on word counts, repetition and compression ratio bands.

Prose of a given length compresses to a narrow range of sizes. Text that compresses much better is
repetitive, and text that compresses much worse is noise, such as encoded binary data. The ratio is
computed for the whole document, to detect long-range repetition, and for fixed-size chunks, to
detect low-quality sections that the rest of the document would average out.

The default bands must be wide enough for any prose. A single corpus varies far less, so
``calibrate_rules`` raises the lower bounds to just below its observed range, for both documents and
chunks. This also catches text padded with separators or symbols. The upper bounds are unchanged,
since good text that mixes languages or quotes identifiers compresses worse than comparable text.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.llm.common.batches import (
    make_batched_udf,
    build_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    records,
    mix_hash64,
    to_utf8_bytes,
)
from lanewise.llm.common.rows import with_struct_fields
from lanewise.llm.common.words import TokenizedTexts, split_words


class CompressionBand(NamedTuple):
    """The expected range of compressed-to-raw size ratios for prose of length ``n_bytes``."""

    n_bytes: int
    lowest: float
    highest: float


RatioFloors = Mapping[tuple[int, int], float]
RatioSlopes = Mapping[int, float]

# For alphabetic scripts at Zstandard level 3. Very short texts are mostly frame overhead and
# always pass.
PROSE_BANDS = (
    CompressionBand(1, 0.0, 16.0),
    CompressionBand(64, 0.35, 1.5),
    CompressionBand(256, 0.32, 0.92),
    CompressionBand(1_024, 0.26, 0.74),
    CompressionBand(4_096, 0.22, 0.68),
    CompressionBand(65_536, 0.15, 0.62),
)

_WHITE_SPACE = b" \t\n\v\f\r"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 5
_LENGTH_CLASSES_PER_DOUBLING = 2
# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
# Regularises a fitted slope towards the bands' slope, with the weight of about 20 very long texts.
_PRIOR_SLOPE_WEIGHT = 1.0

_REPORT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, compression_ratio double, bad_chunk_share double,
    reason string
"""
_PROFILE_SCHEMA = """
    kept boolean, ratio double, script long, length_class long, family long,
    chunks array<struct<script: long, length_class: long, ratio: double, share: double>>
"""


class _CompressionStats(NamedTuple):
    """Byte lengths, compression ratios and bytes per character for a batch of texts or chunks."""

    n_bytes: np.ndarray
    ratios: np.ndarray
    scripts: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """Log-scaled byte lengths, in units of length classes."""
        return _LENGTH_CLASSES_PER_DOUBLING * np.log2(self.n_bytes)

    @property
    def classes(self) -> np.ndarray:
        return np.rint(self.lengths).astype(np.int64)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents. Bounds between ``bands`` are interpolated by log length.

    ``floors`` are additional lower bounds for whole documents, keyed by script and length class, as
    computed by ``calibrate_rules``. A script's floors are interpolated and extrapolated along the
    band midpoint, raised to that script's exponent in ``slopes``. ``chunk_floors`` and
    ``chunk_slopes`` are the equivalents for chunks, using each chunk's own script and length.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    bands: Sequence[CompressionBand] = PROSE_BANDS
    chunk_bytes: int = 2_048
    max_bad_chunk_share: float = 0.3
    level: int = 3
    floors: RatioFloors = field(default_factory=dict)
    slopes: RatioSlopes = field(default_factory=dict)
    chunk_floors: RatioFloors = field(default_factory=dict)
    chunk_slopes: RatioSlopes = field(default_factory=dict)

    def report(self, text: Column | str) -> Column:
        """Return a struct column of the metrics and results described in ``assess_quality``."""
        return make_batched_udf(lambda: self._assess, _REPORT_SCHEMA)(text)

    def profile(self, text: Column | str) -> Column:
        """Return a struct column of the per-text statistics used by ``calibrate_rules``."""
        return make_batched_udf(lambda: self._profile, _PROFILE_SCHEMA)(text)

    def _assess(self, batch: pa.Array) -> pa.Array:
        texts = to_utf8_bytes(batch)
        return self._judge(
            texts, split_words(batch), self._measure(texts), *self._chunks(texts)
        )

    def _profile(self, batch: pa.Array) -> pa.Array:
        texts = to_utf8_bytes(batch)
        words = split_words(batch)
        doc_stats, (chunk_stats, offsets) = self._measure(texts), self._chunks(texts)
        byte_fractions = (
            chunk_stats.n_bytes / doc_stats.n_bytes[offsets_to_segment_ids(offsets)]
        )
        return records(
            kept=self._judge(texts, words, doc_stats, chunk_stats, offsets).field(
                "kept"
            ),
            ratio=doc_stats.ratios,
            script=doc_stats.scripts,
            length_class=doc_stats.classes,
            family=_minhash_signatures(words),
            chunks=build_list_array(
                np.diff(offsets),
                records(
                    script=chunk_stats.scripts,
                    length_class=chunk_stats.classes,
                    ratio=chunk_stats.ratios,
                    share=byte_fractions,
                ),
            ),
        )

    def _judge(
        self,
        texts: np.ndarray,
        words: TokenizedTexts,
        doc_stats: _CompressionStats,
        chunk_stats: _CompressionStats,
        offsets: np.ndarray,
    ) -> pa.StructArray:
        n_words = np.diff(words.offsets)
        n_repeat_words = _count_repeated_words(words)
        band_positions = self._sides(doc_stats, self.floors, self.slopes)
        bad_chunk_share = self._bad_chunk_share(doc_stats, chunk_stats, offsets)
        failures = {
            "too_few_words": n_words < self.min_words,
            "repeated_words": 100 * n_repeat_words > self.max_repeat_percent * n_words,
            "repetitive": band_positions < 0,
            "incompressible": band_positions > 0,
            "bad_chunks": bad_chunk_share > self.max_bad_chunk_share,
        }
        reasons = np.select(list(failures.values()), list(failures), "")
        ignored_bytes = _WHITE_SPACE + _CONTINUATION_BYTES
        return records(
            n_words=n_words,
            word_chars=[len(text.translate(None, ignored_bytes)) for text in texts],
            n_symbols=[
                len(text) - len(text.translate(None, _SYMBOLS)) for text in texts
            ],
            n_dup_lines=[_count_duplicate_lines(text) for text in texts],
            n_repeat_words=n_repeat_words,
            base_failed=failures["too_few_words"] | failures["repeated_words"],
            kept=reasons == "",
            compression_ratio=doc_stats.ratios,
            bad_chunk_share=bad_chunk_share,
            reason=pa.array(reasons, mask=reasons == ""),
        )

    def _measure(self, texts: Sequence[bytes]) -> _CompressionStats:
        compress = zstandard.ZstdCompressor(level=self.level).compress
        ratios = np.array(
            [len(compress(text)) / len(text) if text else 1.0 for text in texts]
        )
        n_bytes = np.array([max(len(text), 1) for text in texts])
        n_characters = [
            max(len(text.translate(None, _CONTINUATION_BYTES)), 1) for text in texts
        ]
        return _CompressionStats(
            n_bytes, ratios, np.rint(n_bytes / n_characters).astype(np.int64)
        )

    def _chunks(self, texts: Sequence[bytes]) -> tuple[_CompressionStats, np.ndarray]:
        """Return compression stats for all chunks of ``texts`` and each text's offset into them."""
        chunk_starts = [range(0, len(text), self.chunk_bytes) for text in texts]
        chunks = [
            text[i : i + self.chunk_bytes]
            for text, starts in zip(texts, chunk_starts)
            for i in starts
        ]
        return self._measure(chunks), lengths_to_offsets(list(map(len, chunk_starts)))

    def _sides(
        self, stats: _CompressionStats, floors: RatioFloors, slopes: RatioSlopes
    ) -> np.ndarray:
        """Classify each ratio as below its band or floor (-1), above its band (1) or in range (0)."""
        lower, upper = self._band_at(np.log(stats.n_bytes))
        lower = np.maximum(lower, self._floors_of(stats, floors, slopes))
        return np.where(stats.ratios < lower, -1, stats.ratios > upper)

    def _band_at(self, log_bytes: np.ndarray) -> list[np.ndarray]:
        n_bytes, *bounds = zip(*sorted(self.bands))
        return [np.interp(log_bytes, np.log(n_bytes), bound) for bound in bounds]

    def _trend(self, lengths: np.ndarray, slope: float = 1.0) -> np.ndarray:
        """Return the expected ratio of prose at each log-scaled length.

        The ratio is capped at 1, since anything above that is only frame overhead.
        """
        lower, upper = self._band_at(lengths * np.log(2) / _LENGTH_CLASSES_PER_DOUBLING)
        return np.minimum((lower + upper) / 2, 1) ** slope

    def _floors_of(
        self, stats: _CompressionStats, floors: RatioFloors, slopes: RatioSlopes
    ) -> np.ndarray:
        """Interpolate each text's floor along the trend from its script's nearest length classes."""
        lengths = stats.lengths
        text_floors = np.zeros(len(stats.ratios))
        for script, keys in groupby(sorted(floors), key=lambda key: key[0]):
            classes, class_floors = np.array([(key[1], floors[key]) for key in keys]).T
            mask = stats.scripts == script
            slope = slopes.get(script, 1.0)
            scales = np.interp(
                lengths[mask], classes, class_floors / self._trend(classes, slope)
            )
            text_floors[mask] = scales * self._trend(lengths[mask], slope)
        return text_floors

    def _bad_chunk_share(
        self,
        doc_stats: _CompressionStats,
        chunk_stats: _CompressionStats,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Return the fraction of each text's bytes in chunks outside their band or below their floor."""
        is_bad = self._sides(chunk_stats, self.chunk_floors, self.chunk_slopes) != 0
        bad_bytes = np.bincount(
            offsets_to_segment_ids(offsets),
            is_bad * chunk_stats.n_bytes,
            len(doc_stats.n_bytes),
        )
        return bad_bytes / doc_stats.n_bytes


class _RatioHistogram(NamedTuple):
    """Text counts by length class and ratio for one script. Counts may be fractional."""

    classes: np.ndarray
    ratios: np.ndarray
    counts: np.ndarray

    def slope(self, trend: np.ndarray) -> float:
        """Fit the exponent of ``trend`` to the per-class medians, weighted by count."""
        medians = np.zeros(len(self.ratios))
        for length_class in np.unique(self.classes):
            mask = self.classes == length_class
            medians[mask] = _weighted_quartiles(self.ratios[mask], self.counts[mask])[1]
        centered = np.log(trend) - np.average(np.log(trend), weights=self.counts)
        sum_xy, sum_xx = (
            self.counts * centered @ values for values in (np.log(medians), centered)
        )
        return float((sum_xy + _PRIOR_SLOPE_WEIGHT) / (sum_xx + _PRIOR_SLOPE_WEIGHT))

    def pooled_quartiles(
        self, trend: np.ndarray, min_texts: int
    ) -> dict[int, np.ndarray]:
        """Return each class's quartiles, pooling rescaled nearby classes to reach ``min_texts``."""
        quartiles = {}
        for length_class, first_index in zip(
            *np.unique(self.classes, return_index=True)
        ):
            distances = np.abs(self.classes - length_class)
            radius = np.searchsorted(
                np.bincount(distances, self.counts).cumsum(), min_texts
            )
            in_pool = distances <= radius
            scaled_ratios = self.ratios[in_pool] * trend[first_index] / trend[in_pool]
            quartiles[int(length_class)] = _weighted_quartiles(
                scaled_ratios, self.counts[in_pool]
            )
        return quartiles


def calibrate_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    n_stddevs: float = 3.5,
    min_margin: float = 0.08,
    min_texts: int = 20,
) -> QualityRules:
    """Return ``rules`` with floors set just below the ratios of the ``docs`` that pass them.

    Texts are bucketed by length and by script, which is inferred from bytes per character. Each
    class's floor is ``n_stddevs`` standard deviations (estimated from the IQR) below its median,
    with a margin of at least ``min_margin`` times the median. No labels are needed, but most texts
    must be of good quality. Calibrate code and prose separately.

    A class with fewer than ``min_texts`` texts is pooled with the nearest classes of the same
    script until it has enough or none remain. Their ratios are rescaled to its length by a curve
    fitted on all of the script's texts, which also extends the floors to lengths not in ``docs``.

    Chunk floors are calibrated the same way, from all chunks of those texts. Each chunk is weighted
    by its fraction of its text's bytes, so a single very long text cannot skew the baseline.

    Exact duplicates and most near-duplicates count once, so a large duplicate cluster cannot skew
    the baseline. Null and empty texts are ignored, and empty input produces no floors. Only counts
    per class and ratio (rounded to three decimal places) are collected to the driver.
    """
    group_cols = ["script", "length_class"]
    profile = replace(rules, floors={}, chunk_floors={}).profile("text")
    doc_entry = F.struct(*group_cols, "text.ratio", F.lit(1.0).alias("share"))
    counts = (
        # inline blocks predicate pushdown, so each text is profiled once, by a single worker.
        docs.select(F.inline(F.array(profile)))
        .where("kept")
        .groupBy(*group_cols, "family")
        .agg(F.min(F.struct("ratio", "chunks")).alias("text"))
        .select(
            F.posexplode(F.concat(F.array(doc_entry), "text.chunks")).alias(
                "place", "part"
            )
        )
        .select((F.col("place") > 0).alias("is_chunk"), "part.*")
        .groupBy("is_chunk", *group_cols, F.round("ratio", 3))
        .agg(F.sum("share"))
        .collect()
    )

    def fit_floors(for_chunks: bool) -> tuple[RatioFloors, RatioSlopes]:
        floors, slopes = {}, {}
        rows = sorted(row[1:] for row in counts if row.is_chunk == for_chunks)
        for script, script_rows in groupby(rows, key=lambda row: row[0]):
            histogram = _RatioHistogram(
                *map(np.array, zip(*(row[1:] for row in script_rows)))
            )
            slopes[script] = histogram.slope(rules._trend(histogram.classes))
            quartiles = histogram.pooled_quartiles(
                rules._trend(histogram.classes, slopes[script]), min_texts
            )
            for length_class, (q1, median, q3) in quartiles.items():
                margin = max(
                    n_stddevs * (q3 - q1) / _IQR_PER_STDDEV, min_margin * median
                )
                floors[script, length_class] = float(median - margin)
        return floors, slopes

    floors, slopes = fit_floors(for_chunks=False)
    chunk_floors, chunk_slopes = fit_floors(for_chunks=True)
    return replace(
        rules,
        floors=floors,
        slopes=slopes,
        chunk_floors=chunk_floors,
        chunk_slopes=chunk_slopes,
    )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics and a pass/fail result for each document's ``text``, without a shuffle.

    - ``n_words`` and ``word_chars``: number of words, and of code points in those words
    - ``n_symbols``: number of characters in the set ``#*$%&|<>``
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: number of words in a 5-gram that occurs more than once in the text
    - ``base_failed``: whether the text has too few words or too many repeated words
    - ``compression_ratio`` of the full text, and ``bad_chunk_share`` as a fraction of its bytes
    - ``kept``: whether all checks pass; if not, ``reason`` names the first failed check

    A null or empty text has counts of 0 and a ratio of 1, and is rejected for too few words. A
    metric exactly at its threshold passes. Each row is evaluated independently, regardless of its
    length or other columns, so duplicate rows get identical results and empty input returns no
    rows. Existing columns of the same name are replaced.
    """
    return with_struct_fields(docs, rules.report("text"))


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``assess_quality``, unchanged."""
    return docs.where(rules.report("text")["kept"])


def _weighted_quartiles(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the interpolated quartiles of ``values``, using ``weights`` as frequencies."""
    order = np.argsort(values)
    ranks, cum_sums = (
        np.append(0, np.cumsum(array[order])) for array in (weights, weights * values)
    )
    width = min(ranks[-1], 1)
    starts = (ranks[-1] - width) * np.array([0.25, 0.5, 0.75])
    return (
        np.interp(starts + width, ranks, cum_sums) - np.interp(starts, ranks, cum_sums)
    ) / width


def _minhash_signatures(words: TokenizedTexts) -> np.ndarray:
    """Return each text's minimum n-gram hash, which its near-duplicates are likely to share."""
    hashes_by_text = np.split(
        words.windows(_REPEAT_WINDOW)[0].view(np.int64), words.offsets[1:-1]
    )
    return np.array(
        [hashes.min(initial=np.iinfo(np.int64).max) for hashes in hashes_by_text]
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(_WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words in each text that belong to an n-gram occurring more than once in it."""
    ngram_hashes, is_complete = words.windows(_REPEAT_WINDOW)
    text_ids = offsets_to_segment_ids(words.offsets)
    ngram_hashes += mix_hash64(text_ids.astype(np.uint64))
    starts = np.flatnonzero(is_complete)
    starts = starts[np.argsort(ngram_hashes[starts])]
    duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[starts]) == 0)
    repeated_starts = np.append(
        starts[duplicate_indices], starts[duplicate_indices + 1]
    )
    is_repeated = np.zeros(len(ngram_hashes), bool)
    for offset in range(_REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return np.bincount(text_ids[is_repeated], minlength=len(words.offsets) - 1)
