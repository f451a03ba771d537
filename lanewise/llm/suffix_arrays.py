"""Per-shard suffix and longest common prefix (LCP) arrays, and merging of sorted suffix runs.

A text is a byte array, treated as zero-padded at the end.
"""

from itertools import pairwise

import numpy as np

from lanewise.llm.common.batches import run_start_mask

WORD_BYTES = 8
_BYTE_PLACE_VALUES = np.uint64(256) ** np.arange(WORD_BYTES, dtype=np.uint64)


def pack_uint64_prefixes(text: np.ndarray, beyond: int = 0) -> np.ndarray:
    """Pack the eight bytes at each position into a uint64, plus ``beyond`` padded positions."""
    padded = np.append(text, np.zeros(beyond + WORD_BYTES, np.uint8))
    return np.ndarray(len(text) + beyond, ">u8", padded, strides=1).astype(np.uint64)


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of ``text``, sorted by their first ``depth`` bytes.

    Uses prefix doubling, following Larsson and Sadakane, "Faster Suffix Sorting" (2007). Suffixes
    with equal prefixes form a group, ranked by its position in the sort order. Each pass sorts only
    the tied groups, by the rank of the suffix just past the sorted prefix, doubling the depth.
    """
    keys = pack_uint64_prefixes(text)
    suffix_array = np.argsort(keys, kind="stable")
    keys = keys[suffix_array]
    unsorted_idx = np.arange(len(text))
    sorted_depth = WORD_BYTES
    ranks = np.zeros(len(text) + depth, np.int64)
    while sorted_depth < depth and len(unsorted_idx):
        is_start = run_start_mask(keys)
        group_ranks = np.maximum.accumulate(unsorted_idx * is_start) + 1
        ranks[suffix_array[unsorted_idx]] = group_ranks
        is_tied = ~(is_start & np.append(is_start[1:], True))
        unsorted_idx = unsorted_idx[is_tied]
        step = min(sorted_depth, depth - sorted_depth)
        suffixes = suffix_array[unsorted_idx]
        keys = group_ranks[is_tied] * (len(text) + 1) + ranks[suffixes + step]
        key_order = np.argsort(keys, kind="stable")
        suffix_array[unsorted_idx], keys = suffixes[key_order], keys[key_order]
        sorted_depth += step
    return suffix_array


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP length of each sorted suffix with its predecessor, capped at ``depth``.

    Follows Kasai et al., "Linear-Time Longest-Common-Prefix Computation" (2001), in visiting
    suffixes in text order and reusing the previous length: when a suffix and its predecessor both
    advance past a shared byte, the LCP drops by exactly one. Bytes are compared only at the ends of
    such runs, vectorised across all runs.
    """
    words = pack_uint64_prefixes(text, beyond=depth + 1)
    predecessor = np.empty_like(suffix_array)
    predecessor[suffix_array] = np.append(len(text), suffix_array[:-1])
    first_byte_matches = np.append(text, np.uint8(0))[predecessor] == text
    continues_run = first_byte_matches & (np.diff(predecessor, append=-1) == 1)
    run_ends = np.flatnonzero(~continues_run)

    run_end_lcp = np.zeros(len(run_ends), np.int64)
    matching_idx = np.arange(len(run_ends))
    for offset in range(0, depth, WORD_BYTES):
        suffixes = run_ends[matching_idx]
        diff_bits = words[suffixes + offset] ^ words[predecessor[suffixes] + offset]
        run_end_lcp[matching_idx] += WORD_BYTES - np.searchsorted(
            _BYTE_PLACE_VALUES, diff_bits, "right"
        )
        matching_idx = matching_idx[diff_bits == 0]

    lcp = np.repeat(run_end_lcp + run_ends, np.diff(run_ends, prepend=-1)) - np.arange(
        len(text)
    )
    lcp = np.minimum(lcp, depth)[suffix_array]
    lcp[:1] = 0
    return lcp


def merge_sorted_runs(strings: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Merge the sorted runs of ``strings`` delimited by ``offsets``, returning sorted indices.

    Runs are merged pairwise, using binary search to find each string's insertion point.
    """
    runs = [np.arange(start, end) for start, end in pairwise(offsets)]
    while len(runs) > 1:
        merged = [
            np.insert(left, np.searchsorted(strings[left], strings[right]), right)
            for left, right in zip(runs[::2], runs[1::2])
        ]
        runs = merged + runs[2 * len(merged) :]
    return runs[0]
