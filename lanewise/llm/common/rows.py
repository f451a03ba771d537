"""Row keys, and helpers for joining results back to rows without column name collisions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY_TYPE = "struct<unnamed: boolean, id: long, variant: long>"


def row_key(id_column: str = "doc_id", *content_cols: str) -> Column:
    """Build a non-null row key that sorts by id, with null ids last.

    The key includes a 64-bit hash of ``content_cols`` (default: ``text``), so rows with null or
    conflicting ids stay distinct, even millions of them, and only duplicate rows share a key.
    """
    return F.struct(
        F.col(id_column).isNull().alias("unnamed"),
        F.col(id_column).cast("long").alias("id"),
        F.xxhash64(*(content_cols or ["text"])).alias("variant"),
    )


def uniform(*columns: Column | str, seed: int) -> Column:
    """Hash ``columns`` to a deterministic pseudorandom number strictly between 0 and 1."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12) + 0.5) / float(
        1 << 52
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column."""
    struct_col = unique_column_name(df, "_record")
    return _flatten_struct(df.withColumn(struct_col, struct), struct_col)


def hint_shuffle_hash(results_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on the narrow side of a join with the corpus.

    That side grows with the corpus, so it is never broadcast. Its partitions are much smaller
    than the matching text partitions, so using it as the build side avoids sorting the texts.
    """
    return results_df.hint("shuffle_hash")


def join_results(df: DataFrame, key: Column, results_df: DataFrame) -> DataFrame:
    """Left join ``results_df`` to ``df`` on ``key``; unmatched rows get nulls."""
    key_col = unique_column_name(df, "_key")
    struct_col = unique_column_name(df, "_record")
    packed_df = results_df.select("key", F.struct(results_df.drop("key").columns)).toDF(
        key_col, struct_col
    )
    return _flatten_struct(
        df.withColumn(key_col, key)
        .join(hint_shuffle_hash(packed_df), key_col, "left")
        .drop(key_col),
        struct_col,
    )


def select_one_row_per_key(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Keep one row for each ``key`` in ``keys_df``, breaking ties deterministically."""
    key_col = unique_column_name(df, "_key")
    rank_col = unique_column_name(df, "_position")
    tie_breaker = F.xxhash64(F.to_json(F.struct(df.drop("text")["*"])))
    return (
        df.withColumns({key_col: key, rank_col: tie_breaker})
        .join(
            hint_shuffle_hash(keys_df.select(F.col("key").alias(key_col))),
            key_col,
            "left_semi",
        )
        .withColumn(
            rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
        )
        .where(F.col(rank_col) == 1)
        .drop(key_col, rank_col)
    )


def _flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name, appending underscores to ``name`` until unused in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
