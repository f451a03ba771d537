"""Helpers for running NumPy code on executors over size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Processing a slice may use a few dozen bytes of memory per input byte.
SLICE_BYTES = 1 << 20

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def make_batched_udf(
    func_factory: Callable[[], Callable[..., pa.Array]],
    return_type: str,
    size: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create a UDF from the Arrow array function that ``func_factory`` builds once per task.

    The function's first argument is a string or list array. It receives about ``size`` bytes or
    list elements per call, and individual values are never split.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            columns = batch.flatten()
            for start, end in iter_slice_bounds(columns[0], size):
                yield func(*[column[start:end] for column in columns])

    udf = F.arrow_udf(process_batches, return_type)
    return lambda *columns: udf(F.struct(*columns))


def iter_slice_bounds(
    column: pa.Array, size: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Iterate over row ranges that each contain about ``size`` text bytes or list elements."""
    length_func = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_func(column).fill_null(0).to_numpy())
    return pairwise(_cuts(np.arange(len(offsets)), offsets, size))


def map_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_cols: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to complete groups, packed into batches of about ``size`` bytes.

    ``func`` receives a batch and the offsets of its groups. ``group_cols`` must be integer
    columns, and the caller must keep groups small. Each group is sorted by ``sort_cols`` so that
    task retries are deterministic.
    """

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_groups(batches, group_cols):
            bounds = _group_offsets(batch, group_cols)
            for start, end in pairwise(
                _cuts(
                    bounds, lengths_to_offsets(_estimate_row_bytes(batch))[bounds], size
                )
            ):
                yield func(
                    batch[start:end], _group_offsets(batch[start:end], group_cols)
                )

    return (
        df.repartition(*group_cols)
        .sortWithinPartitions(*group_cols, *sort_cols)
        .mapInArrow(process_batches, schema)
    )


def _align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], group_cols: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Buffer the last group of each batch, since it may continue in the next batch."""
    buffered = []
    for batch in batches:
        batch = pa.concat_batches([*buffered, batch])
        last_group_start = _group_offsets(batch, group_cols)[-2]
        buffered = [batch[last_group_start:]]
        if last_group_start:
            yield batch[:last_group_start]
    yield from buffered


def _group_offsets(batch: pa.RecordBatch, group_cols: Sequence[str]) -> np.ndarray:
    starts = np.flatnonzero(
        run_start_mask(*[batch[name].to_numpy() for name in group_cols])
    )
    return np.append(starts, len(batch))


def _estimate_row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    """Estimate row sizes, using exact string and binary lengths and averages for other types."""
    sizes = np.zeros(len(batch), np.int64)
    for column in batch.columns:
        is_text = pa.types.is_string(column.type) or pa.types.is_binary(column.type)
        sizes += (
            pc.binary_length(column).to_numpy()
            if is_text
            else column.nbytes // len(batch)
        )
    return sizes


def _cuts(positions: np.ndarray, cumulative_sizes: np.ndarray, size: int) -> list[int]:
    """Return split points: both endpoints and each position reaching a new multiple of ``size``."""
    is_split_point = run_start_mask(cumulative_sizes // size)
    is_split_point[-1] = True
    return positions[is_split_point].tolist()


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of positions that differ from the previous one in any of ``columns``."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = np.cumsum(lengths)
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which every input bit affects the high output bits."""
    return (values ^ (values >> np.uint64(29))) * HASH_MULTIPLIER


def to_utf8_bytes(texts: pa.Array) -> np.ndarray:
    """Convert each string to ``bytes``, treating null as empty."""
    return texts.cast(pa.binary()).fill_null(b"").to_numpy(zero_copy_only=False)


def records(**fields: Sequence | np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from one column per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def build_list_array(
    lengths: Sequence[int] | np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Split ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def numpy_to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert NumPy arrays to an Arrow list array. Requires at least one array."""
    return build_list_array([len(array) for array in arrays], np.concatenate(arrays))


def list_array_to_numpy(column: pa.ListArray) -> list[np.ndarray]:
    """Convert numeric lists to NumPy arrays. Null lists become empty; null elements are dropped."""
    values = column.flatten()
    offsets = lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy())
    if values.null_count:
        offsets = lengths_to_offsets(values.is_valid().to_numpy(zero_copy_only=False))[
            offsets
        ]
    return np.split(values.drop_null().to_numpy(), offsets[1:-1])
