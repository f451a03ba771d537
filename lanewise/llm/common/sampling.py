"""Size-bounded sampling of labeled texts for classifier training."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewise.llm.common.rows import uniform

# Fixed per-row cost added to the text size, so that a byte limit also bounds the row count.
_ROW_OVERHEAD_BYTES = 128


def with_sampling_columns(docs: DataFrame) -> DataFrame:
    """Add the columns ``sample_labeled_texts`` needs. Call before joins to avoid shuffling text."""
    text = F.coalesce("text", F.lit(""))
    row_bytes = F.octet_length(text).cast("long") + _ROW_OVERHEAD_BYTES
    return docs.withColumns(
        {"text": text, "cost": row_bytes, "draw": uniform(text, seed=0)}
    )


def sample_labeled_texts(
    df: DataFrame, max_bytes: int, texts_df: DataFrame | None = None
) -> pa.Table:
    """Return a deterministic stratified sample of ``label`` and ``text``, up to ``max_bytes``.

    Each label gets an equal byte budget. Texts are deduplicated and never truncated, and any text
    larger than its label's budget is skipped. Rows with a null label are excluded.

    If the labels come from a join, omit ``text`` from ``df`` and pass the pre-join table as
    ``texts_df``. Only the sampled texts are then fetched, no matter how rare a label is.
    """
    df = df.where(F.col("label").isNotNull() & (F.col("cost") <= max_bytes))
    label_bytes = dict(df.groupBy("label").agg(F.sum("cost")).collect())
    if not label_bytes:
        return df.select("label", F.lit("").alias("text")).limit(0).toArrow()
    label_budget = max_bytes // len(label_bytes)
    fractions = F.map_from_arrays(
        F.lit(list(label_bytes)),
        F.lit([label_budget / n for n in label_bytes.values()]),
    )
    draw = F.col("draw")
    # The first predicate is implied by the second, but can be pushed down below the label join.
    is_sampled = (draw < label_budget / min(label_bytes.values())) & (
        draw < fractions[F.col("label")]
    )
    df = df.where(is_sampled & (F.col("cost") <= label_budget))
    max_rows = max_bytes // _ROW_OVERHEAD_BYTES
    if texts_df is not None:
        sampled_df = df.dropDuplicates(["draw", "label", "cost"]).orderBy(
            "draw", "label"
        )
        df = texts_df.join(
            F.broadcast(sampled_df.limit(max_rows)), df.drop("label").columns
        )
    return (
        df.select("draw", "label", "cost", "text")
        .distinct()
        .orderBy("draw", "label")
        .limit(max_rows)
        .withColumn("spent", F.sum("cost").over(Window.orderBy("draw", "label")))
        .where(F.col("spent") <= max_bytes)
        .select("label", "text")
        .toArrow()
    )
