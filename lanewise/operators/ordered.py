"""Skew-resistant ordered window functions.

A standard window sorts a whole group in one task, and one carrier, or the guest account, can hold a
third of all orders. Here rows are range-partitioned into blocks of similar size on the sort key
``(*by, *order)``, which spreads a hot group over many tasks. Each block receives a few carry-over
rows that represent the preceding data, and is then windowed independently. The full rows are
shuffled once, as with a standard window, and the result is identical.

Computing block boundaries and carry-over rows takes extra scans of just the columns involved, so
the input should be a stored or materialized table. If it is expensive to compute, pass as
``source`` a table that has the same rows in those columns.

Sort keys are ascending with nulls first, and must be unique within a group. Negate a numeric key
to sort it descending.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lanewise.functions.arithmetic import as_column
from lanewise.operators.relational import prevent_filter_pushdown, top_n_per_group

Aggregate = tuple[Callable[[Column], Column], Column | str]

_MAX_BLOCKS = 16_384
# Blocks are made smaller than this only to keep all cores busy.
_SMALL_BLOCK_ROWS = 100_000
# Keys sampled per block to find boundaries. Every block but the last has at least this many rows.
_KEYS_PER_BLOCK = 100

_KEY, _BLOCK, _OWN = "_sort_key", "_block", "_own"
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def with_running_aggregates(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    source: DataFrame | None = None,
    **aggregates: Aggregate,
) -> DataFrame:
    """Add cumulative aggregates over each row and all preceding rows in its group.

    Each aggregate is a ``(function, input)`` pair. The function must be able to merge its own
    partial results, like ``F.sum``, ``F.min`` and ``F.max``. With empty ``by`` there is one group.
    """
    blocks = _RangeBlocks(rows if source is None else source, by, order, aggregates)
    # Only one group can cross each block boundary, so one partial aggregate row carries its state.
    group = F.col("_group")
    is_boundary_group = F.col(_KEY)["group"].eqNullSafe(blocks.group_at_end())
    cumulative_window = Window.partitionBy(group).orderBy(_BLOCK)
    carryover_df = (
        blocks.source.groupBy(_BLOCK)
        .agg(
            *[
                fn(F.when(is_boundary_group, F.col(name))).alias(name)
                for name, fn in blocks.functions
            ]
        )
        .withColumn("_group", blocks.group_at_end())
        .select(
            _BLOCK,
            *[group[name].alias(name) for name in by],
            *[
                fn(F.col(name)).over(cumulative_window).alias(name)
                for name, fn in blocks.functions
            ],
        )
    )
    return blocks.window(rows, carryover_df, Window.unboundedPreceding)


def with_rolling_aggregates(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    length: int,
    source: DataFrame | None = None,
    **aggregates: Aggregate,
) -> DataFrame:
    """Add rolling aggregates over each row and the ``length - 1`` preceding rows in its group.

    Each aggregate is a ``(function, input)`` pair. Any aggregate function is supported.
    """
    if length < 1:
        raise ValueError("A trailing window holds at least one row")
    # No block is shorter than the window, so each block needs only the tail of the previous one.
    blocks = _RangeBlocks(
        rows if source is None else source, by, order, aggregates, length
    )
    keys = [*by, *blocks.order]
    tails_df = top_n_per_group(
        blocks.tails(), [_BLOCK], [F.desc(key) for key in keys], length - 1, "_n"
    )
    return blocks.window(rows, tails_df.select(_BLOCK, *keys, *aggregates), 1 - length)


def with_row_number(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add ``output_col`` with the 1-based row number within each group."""
    return with_running_aggregates(rows, by, order, **{output_col: (F.sum, F.lit(1))})


class _RangeBlocks:
    """Range partitioning of the sort key into blocks, with boundaries sampled from ``source``.

    The boundaries are literals in the query plan, so a row's block depends only on its values and
    is deterministic across scans and task retries.
    """

    def __init__(
        self,
        source: DataFrame,
        by: Sequence[str],
        order: Sequence[Column | str],
        aggregates: dict[str, Aggregate],
        tail_rows: int = 1,
    ):
        self.by = by
        self.order = [
            key if isinstance(key, str) else f"_order{i}" for i, key in enumerate(order)
        ]
        self.functions = [
            (name, function) for name, (function, _) in aggregates.items()
        ]
        self._inputs = dict(zip(self.order, map(as_column, order))) | {
            name: as_column(value) for name, (_, value) in aggregates.items()
        }
        keys_df = self._keyed(source).select(_KEY)
        self._key_type = keys_df.schema[_KEY].dataType
        stride = max(_KEYS_PER_BLOCK, tail_rows)
        self._bounds, self._tail_starts = _quantiles_as_json(keys_df, stride, tail_rows)
        self.source = self._placed(source)

    def tails(self) -> DataFrame:
        """Return at least ``tail_rows`` trailing rows from every block except the last."""
        tail_start = F.get(self._constant(self._tail_starts), F.col(_BLOCK))
        return self.source.where(F.col(_KEY) >= tail_start)

    def group_at_end(self) -> Column:
        """Return the group key at the boundary between a row's block and the next."""
        return F.get(self._constant(self._bounds)["group"], F.col(_BLOCK))

    def window(
        self, rows: DataFrame, carryover_df: DataFrame, frame_start: int
    ) -> DataFrame:
        """Prepend each block's carry-over rows to the next block and apply the window per block."""
        input_df = self._placed(rows).drop(_KEY).withColumn(_OWN, F.lit(True))
        shifted_df = carryover_df.withColumns(
            {_BLOCK: F.col(_BLOCK) + 1, _OWN: F.lit(False)}
        )
        block_window = (
            Window.partitionBy(*self.by, _BLOCK)
            .orderBy(_OWN, *self.order)
            .rowsBetween(frame_start, Window.currentRow)
        )
        window_cols = {
            name: function(F.col(name)).over(block_window)
            for name, function in self.functions
        }
        return (
            input_df.unionByName(shifted_df, allowMissingColumns=True)
            .repartitionById(len(self._bounds) + 1, F.col(_BLOCK))
            .withColumns(window_cols)
            .where(_OWN)
            .select(*rows.columns, *window_cols)
        )

    def _keyed(self, rows: DataFrame) -> DataFrame:
        group = F.struct(*self.by) if self.by else F.lit(0)
        key = F.struct(group.alias("group"), *self.order)
        return rows.withColumns(self._inputs).withColumn(_KEY, key)

    def _placed(self, rows: DataFrame) -> DataFrame:
        """Assign each row a block ID by binary search over the boundaries, one bit per step."""
        rows = self._keyed(rows).withColumn(_BLOCK, F.lit(0))
        block_id = F.col(_BLOCK)
        for bit in reversed(range(len(self._bounds).bit_length())):
            midpoints = self._constant(self._bounds[(1 << bit) - 1 :: 2 << bit])
            is_upper_half = F.get(midpoints, block_id) <= F.col(_KEY)
            rows = rows.withColumn(
                _BLOCK, block_id * 2 + F.when(is_upper_half, 1).otherwise(0)
            )
        return prevent_filter_pushdown(rows, _BLOCK)

    def _constant(self, json_keys: list[str]) -> Column:
        return F.from_json(
            F.lit(f"[{','.join(json_keys)}]"),
            ArrayType(self._key_type),
            _LOSSLESS_JSON_OPTIONS,
        )


def _block_count(spark: SparkSession, rows: int) -> int:
    """Return one block per shuffle partition, or fewer if blocks would be needlessly small."""
    target_blocks = max(
        rows // _SMALL_BLOCK_ROWS, spark.sparkContext.defaultParallelism
    )
    return min(
        int(spark.conf.get("spark.sql.shuffle.partitions")), target_blocks, _MAX_BLOCKS
    )


def _quantiles_as_json(
    keys_df: DataFrame, stride: int, tail_rows: int
) -> tuple[list[str], list[str]]:
    """Return block boundaries and tail start keys as JSON strings.

    The boundaries are every ``stride``-th key of a sorted random sample, about one per block. Each
    tail start is ``tail_rows`` sample positions, and so at least that many rows, before a boundary.
    Sampling affects only load balancing, not the result.
    """
    row_count = keys_df.count()
    if row_count <= stride:
        return [], []
    sample_size = _block_count(keys_df.sparkSession, row_count) * stride
    sorted_keys = F.sort_array(F.collect_list(_KEY))
    bounds = F.filter("drawn", lambda _, index: (index > 0) & (index % stride == 0))
    tail_starts = F.filter("drawn", lambda _, index: (index + tail_rows) % stride == 0)
    json_cols = [
        F.transform(keys, lambda key: F.to_json(key, _LOSSLESS_JSON_OPTIONS))
        for keys in (bounds, tail_starts)
    ]
    sample_df = keys_df.sample(fraction=min(1.0, sample_size / row_count), seed=0)
    return tuple(sample_df.agg(sorted_keys.alias("drawn")).select(*json_cols).first())
