"""Salted joins of group aggregates to skewed data, where one group may hold a third of the rows.

Rows are salted, and the aggregation records which salts occur in each group. Each aggregate row is
replicated once per observed salt, so a hot key is spread across many tasks while small groups need
little replication.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.operators.relational import null_safe_join

# One salt per bit of a 64-bit bitmask.
_NUM_SALTS = 64


def with_salt(df: DataFrame) -> DataFrame:
    """Add a deterministic salt column derived from ``key``."""
    return df.withColumn("_salt", F.pmod(F.hash("key"), F.lit(_NUM_SALTS)))


def collect_salts() -> Column:
    """Aggregate a group's salts into the bitmask that ``join_salted`` needs in its lookup table."""
    return F.expr("bit_or(shiftleft(1L, _salt))").alias("_salts")


def join_salted(
    salted_df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner join ``salted_df`` with a lookup table aggregated from it, using null-safe equality."""
    all_salts = F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1))
    observed_salts = F.filter(all_salts, lambda salt: F.getbit("_salts", salt) == 1)
    replicated_df = lookup_df.withColumn("_salt", F.explode(observed_salts)).drop(
        "_salts"
    )
    return null_safe_join(salted_df, replicated_df, [*join_keys, "_salt"]).drop("_salt")


def with_group_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    having: Column | None = None,
    **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, keeping only groups that satisfy ``having``.

    ``df`` must have a ``key`` column and is scanned twice.
    """
    df = with_salt(df)
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    agg_df = df.groupBy(*group_cols).agg(collect_salts(), *agg_exprs)
    return join_salted(
        df, agg_df if having is None else agg_df.where(having), group_cols
    )
