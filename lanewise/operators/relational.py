"""Relational helpers shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from lanewise.sources.scratch import materialize

# Maximum number of values pushed down to a scan as an IN list.
_MAX_IN_LIST_VALUES = 200
# Number of 64-bit words in the key bitmap. The size is fixed because the bitmap is broadcast.
_BITMAP_WORDS = 1 << 20


def prevent_filter_pushdown(rows: DataFrame, col_name: str) -> DataFrame:
    """Make downstream filters read ``col_name`` instead of recomputing it.

    The optimizer inlines a column's expression into each filter on it, regardless of cost,
    unless the column is produced by a generator.
    """
    return rows.withColumn(col_name, F.explode(F.array(col_name)))


def top_n_per_group(
    rows: DataFrame,
    by: Sequence[Column | str],
    order: Sequence[Column | str],
    n: int,
    position_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``position_col``.

    Spark recognises this pattern and limits each group before the shuffle, so each input task
    shuffles at most ``n`` rows of a hot group.
    """
    ranked_df = rows.withColumn(
        position_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked_df.where(F.col(position_col) <= n)


def first_per_group(
    rows: DataFrame, by: Sequence[Column | str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group. Null keys form their own group."""
    return top_n_per_group(rows, by, order, 1, "_position").drop("_position")


def top_n_rows(rows: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows with a leading 1-based ``position`` column, without a full sort."""
    position = F.row_number().over(Window.orderBy(*order)).cast("long")
    return rows.orderBy(*order).limit(n).select(position.alias("position"), "*")


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    also: Column | None = None,
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns of ``left``."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    if also is not None:
        conditions.append(also)
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def build_range_filter(keys_df: DataFrame, col_name: str) -> Column:
    """Build a min/max predicate that matches nulls and every value of ``col_name`` in ``keys_df``.

    Applied before a join to ``keys_df``, it lets the scan skip older files using their statistics,
    to the extent that the column's values increase over time.
    """
    # Collect the bounds as strings, because dates before 1583 don't round-trip through Python.
    bounds = keys_df.agg(
        F.min(col_name).cast("string"), F.max(col_name).cast("string")
    ).first()
    data_type = keys_df.schema[col_name].dataType
    lower_bound, upper_bound = (F.lit(bound).cast(data_type) for bound in bounds)
    if data_type == DateType():
        # The scan would shift a bound forward if it fell in the October 1582 Gregorian cutover gap.
        lower_bound = F.trunc(lower_bound, "month")
    return F.col(col_name).between(lower_bound, upper_bound) | F.col(col_name).isNull()


def build_pruning_filter(keys_df: DataFrame, col_name: str) -> Column:
    """Build a data-skipping predicate, using a more selective IN list where possible.

    Falls back to :func:`build_range_filter` for dates or when there are too many distinct values.
    """
    if keys_df.schema[col_name].dataType == DateType():
        return build_range_filter(keys_df, col_name)
    values = [
        value
        for (value,) in keys_df.select(col_name)
        .distinct()
        .take(_MAX_IN_LIST_VALUES + 1)
    ]
    if len(values) > _MAX_IN_LIST_VALUES:
        return build_range_filter(keys_df, col_name)
    is_in_list = F.col(col_name).isin([value for value in values if value is not None])
    return is_in_list | F.col(col_name).isNull() if None in values else is_in_list


def flag_possible_matches(
    rows: DataFrame, key: str, hashes_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is true wherever ``F.hash(key)`` is in single-column ``hashes_df``.

    Probes a broadcast bitmap (a single-hash Bloom filter) without shuffling ``rows``, so unflagged
    rows can bypass a join or aggregation. The false positive rate is about 1.5% per million hashes,
    which affects only performance.
    """

    def word_index(hash_value: Column) -> Column:
        return F.pmod(F.shiftright(hash_value, 6), F.lit(_BITMAP_WORDS))

    def bit_mask(hash_value: Column) -> Column:
        return F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(hash_value, F.lit(64))
        )

    build_hash = F.col(hashes_df.columns[0])
    probe_hash = F.hash(key)
    bitmap_df = hashes_df.groupBy(word_index(build_hash).alias("_word")).agg(
        F.bit_or(bit_mask(build_hash)).alias("_bits")
    )
    probed_df = rows.join(
        F.broadcast(bitmap_df), word_index(probe_hash) == F.col("_word"), "left"
    )
    is_bit_set = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask(probe_hash)) != 0
    return probed_df.withColumn(flag_col, is_bit_set).drop("_word", "_bits")


def add_global_aggregates(rows: DataFrame, **aggregates: Column) -> DataFrame:
    """Add aggregates over all of ``rows`` to each row, without a single-partition window."""
    rows = materialize(rows)
    aggregates_struct = F.struct(
        *[value.alias(name) for name, value in aggregates.items()]
    )
    result_df = rows.withColumn("_overall", rows.agg(aggregates_struct).scalar())
    return result_df.select("*", "_overall.*").drop("_overall")
