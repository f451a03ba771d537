"""Near-duplicate document detection by min-max hashing, verified on the full shingle sets.

Each permutation of the shingles yields two signature values, its minimum and its maximum (Ji et
al., "Min-Max Hash for Jaccard Similarity", 2013). Each value collides between two sets with
probability equal to their Jaccard similarity, so half as many permutations give an unbiased
estimate with slightly lower variance. Documents that agree on a whole band share an LSH bucket.

All matches within a bucket are accounted for without enumerating its pairs:

1. Documents with identical shingle sets are deduplicated.
2. Each member is compared with the bucket's *hub*, its most central member. This connects a
   cluster of near-duplicates in a linear number of comparisons.
3. Members outside the hub's component may still match other members. Most are pruned because too
   few of their shingles occur in any other component. The rest are compared in tiles.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.llm.common.batches import (
    make_batched_udf,
    build_list_array,
    numpy_to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    records,
    run_start_mask,
    mix_hash64,
)
from lanewise.llm.common.rows import (
    KEY_TYPE,
    join_results,
    select_one_row_per_key,
    hint_shuffle_hash,
    row_key,
    with_struct_fields,
)
from lanewise.llm.common.salting import with_group_aggregates
from lanewise.llm.common.tiles import Tiles, compare_in_tiles, union_components
from lanewise.llm.common.words import split_words
from lanewise.operators.components import connected_components
from lanewise.sources.scratch import keeps_only_result, materialize

# Minimum weight of a document, in shingles. This bounds the number of documents per block.
_MIN_MEMBER_WEIGHT = 256
_SHINGLE_BATCH_SIZE = 4_096


@dataclass(frozen=True)
class MinMaxHash:
    """Similarity threshold and LSH settings for near-duplicate document search.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``threshold_percent``. Each band has ``band_values`` values, and enough bands are
    used to keep the false negative rate for pairs exactly at the threshold within ``miss_rate``.
    ``block_shingles`` bounds task memory and does not affect the result.
    """

    shingle_words: int = 5
    threshold_percent: int = 80
    band_values: int = 6
    miss_rate: float = 1e-6
    seed: int = 0
    block_shingles: int = 200_000

    def __post_init__(self):
        if not 0 < self.threshold_percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "The threshold is 1 to 100 percent, and a shingle has a word or more"
            )

    @property
    def permutations(self) -> int:
        """The number of permutations required; every ``band_values`` of them yield two bands."""
        band_miss_rate = max(
            1 - (self.threshold_percent / 100) ** self.band_values, self.miss_rate
        )
        return self.band_values * math.ceil(
            math.log(self.miss_rate, band_miss_rate) / 2
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        words = split_words(pc.ascii_lower(texts))
        sets = []
        for hashes in np.split(
            words.windows(self.shingle_words)[0], words.offsets[1:-1]
        ):
            hashes = np.sort(hashes[: max(len(hashes) - self.shingle_words + 1, 1)])
            sets.append(hashes[run_start_mask(hashes)])
        return sets

    def signatures(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one signature column per set: all minima, then all maxima. Sets must be non-empty."""
        starts = lengths_to_offsets(list(map(len, sets)))[:-1]
        shingles = (np.concatenate([*sets, np.empty(0, np.uint64)]) >> 32).astype(
            np.uint32
        )
        hash_params = np.random.RandomState(self.seed).randint(
            0, 1 << 32, (self.permutations, 2), "u4"
        )
        min_max = np.empty((2, self.permutations, len(sets)), np.uint32)
        for i, (multiplier, increment) in enumerate(hash_params):
            permuted = shingles * (multiplier | 1) + increment
            min_max[0, i] = np.minimum.reduceat(permuted, starts)
            min_max[1, i] = np.maximum.reduceat(permuted, starts)
        return np.concatenate(min_max)

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count, shingle set digest and LSH bucket for each band."""
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        signatures = self.signatures([shingles for shingles in sets if len(shingles)])
        n_bands = len(signatures) // self.band_values
        buckets = np.arange(n_bands, dtype=np.uint64)[:, None] << 32
        for i in range(self.band_values):
            buckets = mix_hash64(buckets + signatures[i :: self.band_values])
        return records(
            n_shingles=sizes,
            digest=[xxhash.xxh3_128_digest(shingles) for shingles in sets],
            buckets=build_list_array(
                n_bands * (sizes > 0), buckets.T.ravel().view(np.int64)
            ),
        )

    def confirm(self, batch: pa.RecordBatch, tiles: Tiles) -> pa.RecordBatch:
        """Verify each tile's pairs by exact Jaccard similarity and return a spanning forest."""
        sets = self.shingle_sets(batch["text"])
        sizes = np.array([len(shingles) for shingles in sets])
        roots = np.arange(len(sets))
        for left, right in tiles:
            intersection = _intersection_sizes(
                [sets[i] for i in left], [sets[i] for i in right]
            )
            union = sizes[left, None] + sizes[right] - intersection
            matches = np.nonzero(100 * intersection >= self.threshold_percent * union)
            union_components(roots, left[matches[0]], right[matches[1]])
        non_root_rows = np.flatnonzero(roots != np.arange(len(sets)))
        keys = batch["key"]
        return pa.record_batch(
            {"node": keys.take(non_root_rows), "root": keys.take(roots[non_root_rows])}
        )


def find_near_duplicates(
    docs: DataFrame, method: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept`` to each document.

    ASCII letters are lowercased, and words are split on ASCII whitespace. A text shorter than a
    shingle counts as one shingle; a null or blank text has none and never matches. Texts are never
    truncated. Each connected component is identified by its smallest ``doc_id``, and that document
    is kept. The similarity threshold is inclusive.

    Null ids sort last, and duplicate rows get identical results. Empty input produces empty
    output. The added columns overwrite existing columns of the same name.
    """
    root = F.col("root")
    components_df = _find_components(docs, method).select(
        "key",
        "n_shingles",
        root["id"].alias("component_id"),
        (root == F.col("key")).alias("kept"),
    )
    return join_results(docs, row_key(), components_df)


def drop_near_duplicates(
    docs: DataFrame, method: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Return the row that ``find_near_duplicates`` keeps per component, without duplicate rows."""
    representatives_df = _find_components(docs, method).where(
        F.col("key") == F.col("root")
    )
    return select_one_row_per_key(docs, row_key(), representatives_df)


@keeps_only_result
def _find_components(docs: DataFrame, method: MinMaxHash) -> DataFrame:
    """Return each distinct ``key`` with its ``n_shingles`` and the ``root`` of its component."""
    texts_df = docs.select(row_key().alias("key"), "text")
    sketch_udf = make_batched_udf(
        lambda: method.sketch, "n_shingles long, digest binary, buckets array<long>"
    )
    sketches_df = materialize(
        with_struct_fields(texts_df, sketch_udf("text")).drop("text")
    )
    non_blank_df = sketches_df.where(F.col("n_shingles") > 0)

    stars_df = materialize(_build_bucket_stars(non_blank_df))
    texts_df = texts_df.join(
        hint_shuffle_hash(stars_df.select("key")), "key", "left_semi"
    )
    texts_df = materialize(texts_df.dropDuplicates(["key"]))
    is_spoke = F.col("key") != F.col("hub")
    roots_df = connected_components(
        _verify_candidate_edges(stars_df, is_spoke, texts_df, method)
    )
    non_hub_edges_df = materialize(
        _find_non_hub_edges(_with_component_roots(stars_df, roots_df), texts_df, method)
    )
    if not non_hub_edges_df.isEmpty():
        roots_df = connected_components(roots_df.union(non_hub_edges_df))

    members_df = _with_component_roots(
        non_blank_df.drop("buckets").dropDuplicates(["key"]), roots_df
    )
    components_df = with_group_aggregates(
        members_df, ["digest"], smallest=F.min("root")
    )
    blank_df = (
        sketches_df.where(F.col("n_shingles") == 0)
        .select("key", "n_shingles", "key")
        .distinct()
    )
    return components_df.select(
        "key", "n_shingles", F.col("smallest").alias("root")
    ).union(blank_df)


def _build_bucket_stars(sketches_df: DataFrame) -> DataFrame:
    """Return distinct pairs of each bucket's ``hub`` and its members, including the hub itself."""
    distinct_sets_df = sketches_df.groupBy("digest", "n_shingles").agg(
        F.min("key").alias("key"), F.first("buckets").alias("buckets")
    )
    entries_df = distinct_sets_df.select(
        "key", "n_shingles", F.explode("buckets").alias("bucket")
    )
    collisions_df = with_group_aggregates(
        entries_df, ["bucket"], having=F.col("size") > 1, size=F.count("*")
    )
    # A document in many large buckets is close to their members' shared content, so it is a good hub.
    centrality = F.sum("size").over(Window.partitionBy("key"))
    ranked_df = materialize(collisions_df.withColumn("rank", -centrality))
    hubs_df = with_group_aggregates(
        ranked_df, ["bucket"], hub=F.min(F.struct("rank", "key"))["key"]
    )
    return hubs_df.select("hub", "key", "n_shingles").distinct()


def _with_component_roots(df: DataFrame, roots_df: DataFrame) -> DataFrame:
    joined_df = df.join(roots_df.withColumnRenamed("node", "key"), "key", "left")
    return joined_df.withColumn("root", F.coalesce("root", "key"))


def _find_non_hub_edges(
    stars_df: DataFrame, texts_df: DataFrame, method: MinMaxHash
) -> DataFrame:
    """Find edges between members of a star that are not both in the hub's component."""
    is_split = (F.col("n_members") > 2) & F.col("several_roots")
    split_stars_df = materialize(
        with_group_aggregates(
            stars_df,
            ["hub"],
            having=is_split,
            n_members=F.count("*"),
            several_roots=F.min("root") != F.max("root"),
            hub_root=F.max(F.when(F.col("key") == F.col("hub"), F.col("root"))),
        )
    )
    threshold_percent = method.threshold_percent
    n_shingles = F.col("n_shingles")
    n_shared = F.col("n_shared")
    overlap_df = _count_shared_shingles(
        texts_df.join(split_stars_df.select("key", "root").distinct(), "key"), method
    )
    candidates_df = materialize(
        split_stars_df.join(overlap_df, "key").where(
            100 * n_shared >= threshold_percent * n_shingles
        )
    )
    if not candidates_df.isEmpty():
        candidates_df = with_group_aggregates(
            candidates_df, ["hub"], least=F.min(n_shingles)
        ).where(
            100 * n_shared
            >= threshold_percent * (n_shingles + F.col("least") - n_shared)
        )
    return _verify_candidate_edges(
        candidates_df, F.col("root") == F.col("hub_root"), texts_df, method
    )


def _count_shared_shingles(texts_df: DataFrame, method: MinMaxHash) -> DataFrame:
    """Count each text's shingles found under another ``root``, an upper bound on any new overlap."""

    def to_shingle_lists(texts: pa.Array) -> pa.Array:
        return numpy_to_list_array(
            [shingles.view(np.int64) for shingles in method.shingle_sets(texts)]
        )

    shingles_df = texts_df.select(
        "key",
        F.xxhash64("root").alias("component"),
        F.explode(
            make_batched_udf(lambda: to_shingle_lists, "array<long>")("text")
        ).alias("shingle"),
    )
    spans_components = F.min("component") != F.max("component")
    shared_df = with_group_aggregates(
        shingles_df, ["shingle"], having=F.col("crosses"), crosses=spans_components
    )
    return shared_df.groupBy("key").agg(F.count("*").alias("n_shared"))


def _verify_candidate_edges(
    stars_df: DataFrame, is_settled: Column, texts_df: DataFrame, method: MinMaxHash
) -> DataFrame:
    """Compare each star's members on full shingle sets, skipping pairs that are both ``is_settled``."""
    members_df = stars_df.select(
        F.xxhash64("hub").alias("group"),
        "key",
        is_settled.alias("settled"),
        F.greatest("n_shingles", F.lit(_MIN_MEMBER_WEIGHT)).alias("weight"),
    )
    edge_schema = f"node {KEY_TYPE}, root {KEY_TYPE}"
    return compare_in_tiles(
        members_df, texts_df, method.block_shingles, method.confirm, edge_schema
    )


def _intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the pairwise intersection sizes of the shingle sets in ``left`` and ``right``."""
    sets = [*left, *right]
    shingles = np.concatenate(sets)
    rows = offsets_to_segment_ids(lengths_to_offsets(list(map(len, sets))))
    order = np.argsort(shingles, kind="stable")
    rows = rows[order]
    starts = np.flatnonzero(run_start_mask(shingles[order]))
    doc_freqs = np.diff(starts, append=len(rows))
    on_both_sides = (rows[starts] < len(left)) & (
        rows[starts + doc_freqs - 1] >= len(left)
    )
    rows = rows[np.repeat(on_both_sides, doc_freqs)]
    offsets = lengths_to_offsets(doc_freqs[on_both_sides])

    sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(offsets) - 1, _SHINGLE_BATCH_SIZE):
        batch_offsets = offsets[start : start + _SHINGLE_BATCH_SIZE + 1]
        membership = np.zeros((len(sets), len(batch_offsets) - 1), np.float32)
        membership[
            rows[batch_offsets[0] : batch_offsets[-1]],
            offsets_to_segment_ids(batch_offsets),
        ] = 1
        sizes += (membership[: len(left)] @ membership[len(left) :].T).astype(np.int64)
    return sizes
