"""Pairwise comparison within arbitrarily large groups, using size-bounded tiles.

Each group is split into blocks, and a tile is a pair of blocks compared by one task. Members can be
flagged as ``settled`` if the caller already knows how they relate to each other; they are then
compared only with unsettled members. A group of duplicates with a few other members therefore has
linear cost. Pairs are never shuffled; each task returns only counts and a spanning forest.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm.common.batches import map_groups
from lanewise.llm.common.salting import with_group_aggregates

Tiles = Iterator[tuple[np.ndarray, np.ndarray]]


def compare_in_tiles(
    members_df: DataFrame,
    payload_df: DataFrame,
    block_weight: int,
    compare_func: Callable[[pa.RecordBatch, Tiles], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Compare each pair of members of a group in exactly one tile, unless both are settled.

    ``members_df`` has the columns ``group`` (a long), ``key``, ``settled`` and ``weight``; each
    block has a total weight of about ``block_weight``. ``payload_df`` has one row per key.
    ``compare_func`` receives a batch with ``group`` and the payload columns, plus the row indices
    of the two blocks of each tile. The first block is unsettled, and the second is either the same
    block or a later one.
    """
    is_settled = F.col("settled")
    weight = F.least("weight", F.lit(block_weight))
    n_unsettled = F.col("n_open")
    n_settled = F.col("n_settled")
    block = F.col("block")
    block_counts_df = with_group_aggregates(
        members_df,
        ["group"],
        having=(n_unsettled > 0) & (F.col("n_members") > 1),
        n_members=F.count("*"),
        n_open=F.ceil(F.sum(F.when(is_settled, 0).otherwise(weight)) / block_weight),
        n_settled=F.ceil(F.sum(F.when(is_settled, weight).otherwise(0)) / block_weight),
    )
    key_hash = F.xxhash64("key")
    block_id = F.when(is_settled, n_unsettled + F.pmod(key_hash, n_settled)).otherwise(
        F.pmod(key_hash, n_unsettled)
    )
    partner_blocks = F.sequence(
        F.lit(0), n_unsettled + F.when(is_settled, 0).otherwise(n_settled) - 1
    )
    # A block's self-comparison reuses its tile with the first settled block, saving one replica.
    self_compare_partner = F.when(n_settled > 0, n_unsettled).otherwise(F.col("low"))
    tiled_df = (
        block_counts_df.select(
            "*", block_id.alias("block"), F.explode(partner_blocks).alias("partner")
        )
        .withColumns(
            {"low": F.least(block, "partner"), "high": F.greatest(block, "partner")}
        )
        .select(
            "group",
            "key",
            "block",
            "low",
            "high",
            (F.col("high") == self_compare_partner).alias("at_home"),
        )
        .where((F.col("low") < F.col("high")) | F.col("at_home"))
        .join(payload_df, "key")
    )

    def compare_batch(batch: pa.RecordBatch, offsets: np.ndarray) -> pa.RecordBatch:
        return compare_func(batch, _iter_tiles(batch, offsets))

    return map_groups(
        tiled_df, ["group", "low", "high"], ["block", "key"], compare_batch, schema
    )


def _iter_tiles(batch: pa.RecordBatch, offsets: np.ndarray) -> Tiles:
    blocks, low, needs_self_compare = (
        np.asarray(batch[name]) for name in ("block", "low", "at_home")
    )
    for start, end in pairwise(offsets):
        split = start + np.count_nonzero(blocks[start:end] == low[start])
        left = np.arange(start, split)
        right = np.arange(split, end)
        if needs_self_compare[start] and len(left) > 1:
            yield left, left
        if len(left) and len(right):
            yield left, right


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components of each ``(left[i], right[i])`` pair in place (vectorized union-find).

    On return, ``roots`` maps each row to the smallest row index in its connected component.
    """
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
