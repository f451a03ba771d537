"""Near-duplicate embedding detection using a pivot permutation index.

Similar vectors share most of their nearest reference points, or pivots
(Tellez, Chávez and Navarro, "Succinct Nearest Neighbor Search", 2013). Each vector is added to
the inverted lists of its pivots. Vectors that appear in the same list and share enough pivots are
candidate pairs, which are verified by exact cosine similarity.

A pair can appear in several lists, but is only counted in the list of its lowest-numbered shared
pivots. Edges can therefore be counted locally, without shuffling pairs to deduplicate them.

The vectors within half the threshold angle of a pivot form its *core*. They all match each other
and never match a vector in another core, so their edges are counted without pairwise comparison.
A large duplicate cluster is sure to be sampled and yield a pivot, so its cost is linear in its size.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.llm.common.batches import make_batched_udf, build_list_array, records
from lanewise.llm.common.rows import (
    KEY_TYPE,
    join_results,
    row_key,
    uniform,
    with_struct_fields,
)
from lanewise.llm.common.salting import with_group_aggregates
from lanewise.llm.common.tiles import Tiles, compare_in_tiles, union_components
from lanewise.operators.components import connected_components
from lanewise.sources.scratch import keeps_only_result, materialize

_COSINE_BATCH_SIZE = 1 << 21
_STRIP_ROWS = 256
# Tighten the core's cosine cutoff by this margin so rounding errors cannot create false matches.
_COSINE_TOLERANCE = 1e-9
_MATCH_SCHEMA = f"key {KEY_TYPE}, n_links long, root {KEY_TYPE}"


@dataclass(frozen=True)
class PivotIndex:
    """Similarity threshold and index settings for near-duplicate vector search.

    Each vector is represented by its ``nearest`` pivots, and a candidate pair must share at least
    ``min_shared`` of them. Pivots are selected from a sample of ``4 * sqrt(n_vectors)`` vectors,
    capped at ``max_pivots``; every vector is indexed.

    The last two settings only control partitioning and do not affect the result. Inverted lists
    are keyed by pairs or triples of pivots if single-pivot lists would exceed ``list_length`` on
    average, and a task compares two blocks of ``block_rows`` vectors from a list at a time.
    """

    threshold: float = 0.95
    nearest: int = 12
    min_shared: int = 3
    max_pivots: int = 8_192
    seed: int = 0
    list_length: int = 32_768
    block_rows: int = 4_096

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or not 1 <= self.min_shared <= self.nearest < 256
        ):
            raise ValueError(
                "The threshold is in (0, 1], and 1 <= min_shared <= nearest < 256"
            )

    @property
    def core_cosine(self) -> float:
        """The cosine of half the threshold angle, plus a rounding tolerance."""
        return math.sqrt((1 + self.threshold) / 2) + _COSINE_TOLERANCE

    def choose_pivots(self, sample: np.ndarray) -> np.ndarray:
        """Greedily select unit vectors over twice the threshold angle apart, densest first."""
        chunks = np.array_split(sample, len(sample) ** 2 // _COSINE_BATCH_SIZE + 1)
        density = np.concatenate(
            [(chunk @ sample.T >= self.core_cosine).sum(1) for chunk in chunks]
        )
        max_pivot_cosine = 2 * self.threshold**2 - 1 - _COSINE_TOLERANCE
        is_eligible = np.ones(len(sample), bool)
        selected_rows = []
        for row in np.argsort(-density, kind="stable"):
            if is_eligible[row]:
                selected_rows.append(row)
                is_eligible &= sample @ sample[row] < max_pivot_cosine
        # The highest pivot ids are used in the fewest lists, so assign them to the densest regions.
        return sample[selected_rows[::-1]]

    def describe(self, pivots: np.ndarray, vectors: pa.Array) -> pa.Array:
        """Return each vector's nearest pivots in order, and whether it is in the first's core."""
        cosines = _normalize_vectors(vectors, pivots.shape[1]) @ pivots.T
        k = min(self.nearest, len(pivots))
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        order = np.argsort(
            -np.take_along_axis(cosines, nearest, 1), axis=1, kind="stable"
        )
        nearest = np.take_along_axis(nearest, order, 1).astype(np.int32)
        in_core = cosines.max(axis=1) >= self.core_cosine
        return records(
            pivots=build_list_array([k] * len(vectors), nearest.ravel()),
            settled=in_core,
        )


@dataclass(frozen=True)
class _Lists:
    """Inverted index layout, with one list per combination of ``arity`` pivots."""

    n_pivots: int
    nearest: int
    min_shared: int
    arity: int

    @classmethod
    def sized_for(cls, index: PivotIndex, n_pivots: int, n_vectors: int) -> "_Lists":
        nearest = min(index.nearest, n_pivots)
        min_shared = min(index.min_shared, n_pivots)
        for arity in range(1, min(min_shared, 3) + 1):
            n_entries = n_vectors * math.comb(nearest - min_shared + arity, arity)
            if n_entries <= index.list_length * math.comb(n_pivots, arity):
                break
        return cls(n_pivots, nearest, min_shared, arity)

    def of(self, pivots: Column) -> Column:
        """Return a vector's list ids, skipping pivots too high to be a pair's lowest shared ones."""
        sorted_pivots = F.sort_array(pivots)
        prefix_positions = range(self.nearest - self.min_shared + self.arity)
        list_ids = [
            sum(
                sorted_pivots[i].cast("long") * self.n_pivots**n
                for n, i in enumerate(positions[::-1])
            )
            for positions in combinations(prefix_positions, self.arity)
        ]
        return F.array(*list_ids)

    def candidates(
        self, list_id: int, left_pivots: np.ndarray, right_pivots: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs that share enough pivots and are assigned to ``list_id``."""
        pivot_ids = np.union1d(left_pivots, right_pivots)
        membership = np.zeros((len(pivot_ids), len(right_pivots)), np.uint8)
        membership[
            np.searchsorted(pivot_ids, right_pivots),
            np.arange(len(right_pivots))[:, None],
        ] = 1
        n_shared, n_shared_in_prefix = np.zeros(
            (2, len(left_pivots), len(right_pivots)), np.uint8
        )
        for pivot in left_pivots.T:
            hits = membership[np.searchsorted(pivot_ids, pivot)]
            n_shared += hits
            n_shared_in_prefix += (
                hits * (pivot <= list_id % self.n_pivots).view(np.uint8)[:, None]
            )
        return (n_shared >= self.min_shared) & (n_shared_in_prefix == self.arity)


def find_near_duplicate_vectors(
    vectors: DataFrame, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to rows of ``vec_id`` and ``embedding``.

    Two vectors match if the index returns them as candidates and their double-precision cosine
    similarity is at least the threshold. Each connected component is identified by its smallest
    id, and that vector is kept. Vectors that are null, empty or zero, or contain a null or
    non-finite element, never match. Shorter vectors are zero-padded.

    Null ids sort last. Duplicate rows count as one vector and get identical results. Empty input
    produces empty output. The added columns overwrite existing columns of the same name.
    """
    key = row_key("vec_id", "embedding")
    joined_df = join_results(
        vectors,
        key,
        _find_components(vectors.select(key.alias("key"), "embedding"), index),
    )
    return joined_df.withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)),
            "component_id": F.coalesce("component_id", F.col("vec_id").cast("long")),
            "kept": F.coalesce("kept", F.lit(True)),
        }
    )


@keeps_only_result
def _find_components(vectors: DataFrame, index: PivotIndex) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for vectors with at least one match."""
    matches_df = materialize(_links(vectors, index))
    roots_df = connected_components(matches_df.select("key", "root")).withColumnRenamed(
        "node", "key"
    )
    return (
        matches_df.groupBy("key")
        .agg(F.sum("n_links").alias("n_links"))
        .join(roots_df, "key", "left")
        .withColumns({"component_id": F.col("root.id"), "kept": F.col("root").isNull()})
        .drop("root")
    )


def _links(vectors: DataFrame, index: PivotIndex) -> DataFrame:
    """Return a vector's match count and local root for each tile or core where it has matches."""
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid_df = vectors.where(is_finite & F.exists("embedding", lambda x: x != 0))
    n_vectors, width = valid_df.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not n_vectors:
        return vectors.sparkSession.createDataFrame([], _MATCH_SCHEMA)
    valid_df = valid_df.dropDuplicates(["key"])

    pivots = index.choose_pivots(
        _normalize_vectors(_sample_vectors(valid_df, n_vectors, index), width)
    )
    broadcast_pivots = vectors.sparkSession.sparkContext.broadcast(pivots)
    nearest_pivots_udf = make_batched_udf(
        lambda: partial(index.describe, broadcast_pivots.value),
        "pivots array<int>, settled boolean",
        size=width * _COSINE_BATCH_SIZE // max(len(pivots), width),
    )
    indexed_df = materialize(
        with_struct_fields(valid_df, nearest_pivots_udf("embedding"))
    )

    inverted = _Lists.sized_for(index, len(pivots), n_vectors)
    postings_df = indexed_df.select(
        F.explode(inverted.of(F.col("pivots"))).alias("group"),
        "key",
        "settled",
        F.lit(1).alias("weight"),
    )
    verify = partial(
        _verify_candidates, inverted=inverted, width=width, threshold=index.threshold
    )
    payload_df = indexed_df.drop("settled")
    tile_matches_df = compare_in_tiles(
        postings_df, payload_df, index.block_rows, verify, _MATCH_SCHEMA
    )
    core_matches_df = with_group_aggregates(
        indexed_df.where("settled").select("key", F.col("pivots")[0].alias("core")),
        ["core"],
        having=F.col("n_links") > 0,
        n_links=F.count("*") - 1,
        root=F.min("key"),
    )
    return tile_matches_df.unionByName(core_matches_df.drop("core"))


def _sample_vectors(vectors: DataFrame, n_vectors: int, index: PivotIndex) -> pa.Array:
    """Sample the vectors with the lowest random values, prefiltering to limit data transfer."""
    sample_size = min(4 * math.isqrt(n_vectors), index.max_pivots)
    random_value = uniform("key", seed=index.seed)
    for candidates_df in (
        vectors.where(random_value < 4 * sample_size / n_vectors),
        vectors,
    ):
        sample = (
            candidates_df.orderBy(random_value, "key")
            .limit(sample_size)
            .select("embedding")
            .toArrow()
        )
        if len(sample):
            break
    return sample["embedding"].combine_chunks()


def _verify_candidates(
    batch: pa.RecordBatch, tiles: Tiles, inverted: _Lists, width: int, threshold: float
) -> pa.RecordBatch:
    """Count each vector's matches within the tiles and build a spanning forest of them."""
    vectors = _normalize_vectors(batch["embedding"], width)
    list_ids = batch["group"].to_numpy()
    pivots = batch["pivots"].flatten().to_numpy().reshape(len(batch), -1)
    n_links = np.zeros(len(batch), np.int64)
    roots = np.arange(len(batch))
    for left, right in _split_tiles_into_strips(tiles):
        candidates = inverted.candidates(list_ids[left[0]], pivots[left], pivots[right])
        candidates &= left[:, None] < right
        has_candidates = candidates.any(axis=1)
        left = left[has_candidates]
        candidates = candidates[has_candidates]
        rows, columns = np.nonzero(
            candidates & (vectors[left] @ vectors[right].T >= threshold)
        )
        np.add.at(n_links, np.append(left[rows], right[columns]), 1)
        union_components(roots, left[rows], right[columns])
    matched_rows = np.flatnonzero(n_links)
    keys = batch["key"]
    return pa.record_batch(
        {
            "key": keys.take(matched_rows),
            "n_links": n_links[matched_rows],
            "root": keys.take(roots[matched_rows]),
        }
    )


def _split_tiles_into_strips(tiles: Tiles) -> Tiles:
    """Yield strips of rows, each paired with the rows from its start on, to keep large tiles cheap."""
    for left, right in tiles:
        for start in range(0, len(left), _STRIP_ROWS):
            yield left[start : start + _STRIP_ROWS], right[right >= left[start]]


def _normalize_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width))
    value_mask = np.arange(width) < vectors.value_lengths().to_numpy()[:, None]
    matrix[value_mask] = vectors.flatten().to_numpy()
    # Rescale first so that squaring cannot overflow or underflow.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
