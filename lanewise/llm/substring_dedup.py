"""Exact substring deduplication, using one suffix array per shard of the corpus.

A *window* is a substring of the minimum duplicate length. With arbitrary sharding, every shard
would have to be compared with every other, so the text is partitioned by content instead:

1. A window's *anchor* is its minimizer: the smallest hash among its half-length substrings. Equal
   windows have equal anchors, and roughly fifty consecutive windows share the same one.
2. Anchors are counted across the corpus. Windows whose anchor occurs once cannot be duplicates.
   The rest are partitioned by their anchor's *home*, one of the text blocks in which it occurs.
   Adjacent anchors usually have the same home, so long spans are shuffled as single rows.
3. Homes are packed into shards. Each shard's suffix array and longest common prefix (LCP) array
   identify its local duplicates.
4. The spans of a frequent anchor are salted across many shards. Each of these emits its distinct
   windows in suffix order, and merging the sorted runs identifies cross-shard duplicates.

Hashes are used only for partitioning. Window equality is always checked on the raw bytes.
"""

from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm.common.batches import (
    list_array_to_numpy,
    make_batched_udf,
    build_list_array,
    map_groups,
    lengths_to_offsets,
    offsets_to_segment_ids,
    records,
    run_start_mask,
    mix_hash64,
    to_utf8_bytes,
)
from lanewise.llm.common.rows import KEY_TYPE, row_key, with_struct_fields
from lanewise.llm.common.salting import with_group_aggregates
from lanewise.llm.suffix_arrays import (
    WORD_BYTES,
    build_lcp_array,
    pack_uint64_prefixes,
    merge_sorted_runs,
    build_suffix_array,
)

# Size of a home block within a document. Also roughly bounds the length of a candidate span.
_BUCKET_BYTES = 4_096
# Number of windows hashed per batch in a long text.
_HASH_BATCH_SIZE = 1 << 17

_SPAN_SCHEMA = f"key {KEY_TYPE}, start long, end long"
_RUN_SCHEMA = f"bucket long, windows binary, spans array<struct<key: {KEY_TYPE}, start: long, end: long>>"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 200,
    copies_per_shard: int = 64,
    shard_bytes: int = 1 << 18,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that occurs more than once.

    Texts are read as UTF-8. A duplicate may be in the same document or overlap itself, but never
    spans two documents. All occurrences are removed, so no tie-breaking is needed. For each row,
    returns ``doc_id``, ``n_bytes``, ``removed`` (the maximal spans, as byte ``start`` and exclusive
    ``end``) and ``kept_bytes``, which is binary because a span can split a multi-byte character.

    Null text is treated as empty, and texts are never truncated. Identical rows are duplicates of
    each other; rows with a null or shared id are treated as separate documents. Other columns are
    ignored, and empty input returns no rows. ``copies_per_shard`` and ``shard_bytes`` bound
    per-task memory and do not affect the result.
    """
    if min_bytes < 2 * WORD_BYTES:
        raise ValueError(f"A repeat is at least {2 * WORD_BYTES} bytes long")
    # Both joins on this DataFrame reuse the same shuffle, provided neither casts the join key.
    texts = docs.select(row_key().cast(KEY_TYPE).alias("key"), "text")
    candidates = _partition_candidate_spans(texts, min_bytes, copies_per_shard)
    search = partial(_search_shard, length=min_bytes)
    runs = map_groups(
        candidates, ["home", "part"], ["key", "start"], search, _RUN_SCHEMA, shard_bytes
    )
    spans = map_groups(
        runs, ["bucket"], [], partial(_merge_shards, length=min_bytes), _SPAN_SCHEMA
    )
    spans_by_doc = spans.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    )
    schema = (
        "n_bytes long, removed array<struct<start: long, end: long>>, kept_bytes binary"
    )
    deduplicated = make_batched_udf(lambda: _remove_spans, schema)(
        "text", "spans.start", "spans.end"
    )
    return with_struct_fields(
        texts.join(spans_by_doc, "key", "left"), deduplicated
    ).select(F.col("key.id").alias("doc_id"), "n_bytes", "removed", "kept_bytes")


def _partition_candidate_spans(
    texts: DataFrame, length: int, copies_per_shard: int
) -> DataFrame:
    """Return candidate duplicate spans with their partition key (``home``) and salt (``part``)."""
    split_udf = make_batched_udf(
        lambda: partial(_split_into_segments, length=length),
        "array<struct<anchor: long, start: long, n_windows: long, copies: long>>",
    )
    block_hash = F.xxhash64("key", F.floor(F.col("start") / _BUCKET_BYTES))
    candidates = with_group_aggregates(
        texts.select("key", F.inline(split_udf("text"))),
        ["anchor"],
        having=F.col("all_copies") > 1,
        all_copies=F.sum("copies"),
        home=F.min(block_hash),
    )
    # Round up to a power of two so that adjacent anchors of similar frequency stay co-located.
    n_salts = F.pow(
        2, F.ceil(F.log2(F.ceil(F.col("all_copies") / copies_per_shard)))
    ).cast("long")
    segment = F.struct("start", "n_windows", "home", n_salts.alias("parts"))
    segments_by_doc = candidates.groupBy("key").agg(
        F.sort_array(F.collect_set(segment)).alias("segments")
    )
    merge_udf = make_batched_udf(
        lambda: partial(_merge_adjacent_segments, length=length),
        "array<struct<start: long, home: long, parts: long, bytes: binary>>",
    )
    fields = [f"segments.{name}" for name in ("start", "n_windows", "home", "parts")]
    return (
        texts.join(segments_by_doc, "key")
        .select("key", F.inline(merge_udf("text", *fields)))
        .withColumn("part", F.pmod(F.xxhash64(block_hash), "parts"))
    )


def _split_into_segments(texts: pa.Array, length: int) -> pa.Array:
    """Split each text into segments of consecutive windows that share an anchor."""
    batches = [np.empty((4, 0), np.int64)]
    counts = np.zeros(len(texts), np.int64)
    for row, text in enumerate(to_utf8_bytes(texts)):
        for start in range(0, len(text) - length + 1, _HASH_BATCH_SIZE):
            chunk = np.frombuffer(
                text[start : start + _HASH_BATCH_SIZE + length - 1], np.uint8
            )
            batches.append(_find_anchor_runs(chunk, length, start))
            counts[row] += batches[-1].shape[1]
    anchor, start, n_windows, copies = np.concatenate(batches, axis=1)
    return build_list_array(
        counts, records(anchor=anchor, start=start, n_windows=n_windows, copies=copies)
    )


def _find_anchor_runs(text: np.ndarray, length: int, offset: int) -> np.ndarray:
    """Return the anchor, start, window count and copy count of each run of equal anchors.

    The copy count is 2 if the anchor recurs within the run, and 1 otherwise.
    """
    hashes = _substring_hashes(text, length // 2)
    hashes_per_window = length - length // 2 + 1
    anchors = _widen_windows(hashes, 1, hashes_per_window, np.minimum)
    is_start = run_start_mask(anchors)
    # If the anchor slides out of the window and the minimum is unchanged, it must occur again.
    recurs = np.append(
        (hashes[: len(anchors) - 1] == anchors[1:]) & ~is_start[1:], False
    )
    # Only runs with a recurring anchor can exceed hashes_per_window; split them into shorter runs.
    recurrences = np.flatnonzero(recurs)
    is_start[recurrences[run_start_mask(recurrences // hashes_per_window)] + 1] = True
    starts = np.flatnonzero(is_start)
    n_windows = np.append(starts[1:], len(anchors)) - starts
    copies = 1 + np.logical_or.reduceat(recurs, starts)
    return np.array([anchors[starts], starts + offset, n_windows, copies])


def _substring_hashes(text: np.ndarray, length: int) -> np.ndarray:
    word_hashes = mix_hash64(pack_uint64_prefixes(text)[: len(text) - WORD_BYTES + 1])
    hashes = _widen_windows(
        word_hashes, WORD_BYTES, length, lambda left, right: mix_hash64(left) + right
    )
    return mix_hash64(hashes).view(np.int64)


def _widen_windows(
    values: np.ndarray, width: int, target: int, combine: Callable
) -> np.ndarray:
    """Combine sliding-window values of size ``width`` into values for windows of ``target``."""
    while width < target:
        step = min(width, target - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _merge_adjacent_segments(
    texts: pa.Array, *segments: pa.Array, length: int
) -> pa.Array:
    """Merge adjacent segments assigned to the same partition and attach their bytes."""
    row = offsets_to_segment_ids(
        lengths_to_offsets(segments[0].value_lengths().to_numpy())
    )
    start, n_windows, home, n_salts = (field.flatten().to_numpy() for field in segments)
    gap_offset = start - lengths_to_offsets(n_windows)[:-1]
    first_idx = np.flatnonzero(
        run_start_mask(row, gap_offset, home, n_salts, start // _BUCKET_BYTES)
    )
    row, start = row[first_idx], start[first_idx]
    end = start + np.add.reduceat(n_windows, first_idx) + length - 1
    text_bytes = to_utf8_bytes(texts)
    span_bytes = [text_bytes[i][a:b] for i, a, b in zip(row, start, end)]
    spans = records(
        start=start, home=home[first_idx], parts=n_salts[first_idx], bytes=span_bytes
    )
    return build_list_array(np.bincount(row, minlength=len(texts)), spans)


def _search_shard(shard: pa.RecordBatch, _: np.ndarray, length: int) -> pa.RecordBatch:
    """Return one row of shard-local duplicates, plus sorted window runs for the merge step."""
    span_bytes = to_utf8_bytes(shard["bytes"])
    text = np.frombuffer(b"".join(span_bytes), np.uint8)
    offsets = lengths_to_offsets(list(map(len, span_bytes)))
    start, home, n_salts = (
        shard[name].to_numpy() for name in ("start", "home", "parts")
    )
    span_ids = offsets_to_segment_ids(offsets)

    suffix_array = build_suffix_array(text, length)
    group_ids = np.cumsum(build_lcp_array(text, suffix_array, length) < length)
    is_window = (np.arange(len(text)) + length <= offsets[1:][span_ids])[suffix_array]
    suffix_array = suffix_array[is_window]
    group_ids = group_ids[is_window]
    is_duplicate = np.zeros(len(text), np.int8)
    is_duplicate[suffix_array[np.bincount(group_ids)[group_ids] > 1]] = 1
    local_first, local_stop = (
        np.flatnonzero(np.diff(is_duplicate, prepend=0)).reshape(-1, 2).T
    )

    # Hash-partition the distinct windows of a salted home by content, with as many buckets as salts.
    emitted = suffix_array[
        run_start_mask(group_ids) & (n_salts > 1)[span_ids[suffix_array]]
    ]
    content_hash = (
        _substring_hashes(text, length)[emitted] >> 24 if len(emitted) else emitted
    )
    bucket = home[span_ids[emitted]] ^ content_hash % n_salts[span_ids[emitted]]
    bucket_order = np.argsort(bucket, kind="stable")
    emitted, bucket = emitted[bucket_order], bucket[bucket_order]
    run_offsets = np.append(np.flatnonzero(run_start_mask(bucket)), len(emitted))
    windows = sliding_window_view(text, length)

    first = np.append(local_first, emitted)
    stop = np.append(local_stop, emitted + 1)
    shift = (start - offsets[:-1])[span_ids[first]]
    spans = records(
        key=shard["key"].take(span_ids[first]),
        start=first + shift,
        end=stop + shift + length - 1,
    )
    return pa.record_batch(
        {
            "bucket": np.append(
                hash((home[0], shard["part"][0].as_py())), bucket[run_offsets[:-1]]
            ),
            "windows": [b""]
            + [windows[emitted[a:b]].tobytes() for a, b in pairwise(run_offsets)],
            "spans": build_list_array(
                np.append(len(local_first), np.diff(run_offsets)), spans
            ),
        }
    )


def _merge_shards(
    runs: pa.RecordBatch, buckets: np.ndarray, length: int
) -> pa.RecordBatch:
    """Return spans of windows found in multiple runs of a bucket, plus shard-local duplicates."""
    run_bytes = to_utf8_bytes(runs["windows"])
    windows = np.frombuffer(b"".join(run_bytes), f"S{length}")
    offsets = lengths_to_offsets([len(run) // length for run in run_bytes])
    is_duplicate_window = np.zeros(len(windows), bool)
    for first, stop in pairwise(buckets):
        order = merge_sorted_runs(windows, offsets[first : stop + 1])
        duplicate_idx = np.flatnonzero(~run_start_mask(windows[order]))
        is_duplicate_window[order[duplicate_idx]] = is_duplicate_window[
            order[duplicate_idx - 1]
        ] = True
    is_duplicate_span = np.repeat(
        np.diff(offsets) == 0, runs["spans"].value_lengths().to_numpy()
    )
    is_duplicate_span[~is_duplicate_span] = is_duplicate_window
    return pa.RecordBatch.from_struct_array(
        runs["spans"].flatten().filter(is_duplicate_span)
    )


def _remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Merge each text's sorted spans where they overlap or touch, and remove them from the text."""
    text_bytes = to_utf8_bytes(texts)
    counts = []
    kept_bytes = []
    all_edges = []
    for text, start, end in zip(
        text_bytes, list_array_to_numpy(starts), list_array_to_numpy(ends)
    ):
        edges = []
        if len(start):
            max_end = np.maximum.accumulate(end)
            has_gap = start[1:] > max_end[:-1]
            merged_spans = (
                start[np.append(True, has_gap)],
                max_end[np.append(has_gap, True)],
            )
            edges = np.column_stack(merged_spans).ravel().tolist()
        bounds = [0, *edges, len(text)]
        kept_bytes.append(
            b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
        )
        counts.append(len(edges) // 2)
        all_edges += edges
    all_edges = np.array(all_edges, np.int64)
    removed = build_list_array(
        counts, records(start=all_edges[::2], end=all_edges[1::2])
    )
    return records(
        n_bytes=list(map(len, text_bytes)), removed=removed, kept_bytes=kept_bytes
    )
