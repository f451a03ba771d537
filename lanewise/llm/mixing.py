"""Resample sources to target weights with Pareto order sampling, using only the DataFrame API.

Each source's target is a multiple of its size. The integer part of that multiple is the number of
full copies of every document. The fractional part is sampled without replacement (Rosén, "On
Sampling with Probability Proportional to Size", 1997): documents are ranked by random odds divided
by their inclusion odds, and the sample size is the sum of their inclusion probabilities.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.llm.common.rows import join_results, row_key, uniform, unique_column_name
from lanewise.llm.common.salting import join_salted, with_salt, collect_salts
from lanewise.operators.ordered import with_running_aggregates
from lanewise.operators.relational import null_safe_join
from lanewise.sources.scratch import keeps_only_result, materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Treat a target within floating-point error of an integer number of copies as that integer.
_ROUNDING_TOLERANCE = 1e-12
_INFINITY_SENTINEL = 1e300


@dataclass(frozen=True)
class MixConfig:
    """Configuration for how many words to sample from each source.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence
    cycled over the sources in code point order, nulls last. The total word budget is ``budget``
    times the corpus word count. Each source is capped at ``max_copies`` times its own size, and
    the excess is redistributed to the other sources by weight.

    A document's inclusion probability scales with its size to the power ``length_bias``. For large
    sources, a fixed-size sample lands close to the target. For small ones it may not, so the cutoff
    shifts by the fewest documents needed to get within ``tolerance``, or as close as possible.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_copies: int = 2
    length_bias: float = 0.5
    tolerance: float = 0.002
    seed: int = 0

    def __post_init__(self):
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(values) < 0 or self.budget < 0 or self.max_copies < 1:
            raise ValueError(
                "A mix needs weights and a budget of 0 or more, and a copy at least"
            )

    def weight(self) -> Column:
        """Return the weight of each row's ``source``. Expects one row per source."""
        if isinstance(self.weights, Mapping):
            cases = [
                F.when(F.col("source").eqNullSafe(s), w)
                for s, w in self.weights.items()
            ]
            return F.coalesce(*cases, F.lit(0)).cast("double")
        index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
        return F.lit([float(weight) for weight in self.weights])[
            index % len(self.weights)
        ]


def plan_mix(docs: DataFrame, mix: MixConfig) -> DataFrame:
    """Add the sampling plan columns to each document.

    Adds ``size`` (word count), the source's ``source_size`` and ``target``, the ``probability`` of
    one extra copy beyond the full copies, the number of ``copies``, and ``taken`` (words sampled).

    Texts are never truncated. A null or blank text has size 0 and gets only the full copies. A null
    source is treated as its own source. Sampling is deterministic: random draws depend on the seed
    and the row's id, text and source, which also break ties. Duplicate rows all count and are
    sampled together. Empty input returns no rows. Existing columns of the same name are replaced.
    """
    return join_results(docs, _key(), _build_mix_plan(docs, mix))


def mix_sources(docs: DataFrame, mix: MixConfig) -> DataFrame:
    """Repeat each row of ``docs`` by the number of copies that ``plan_mix`` assigns to it."""
    copies_col = unique_column_name(docs, "_copies")
    planned_df = join_results(
        docs,
        _key(),
        _build_mix_plan(docs, mix).select("key", F.col("copies").alias(copies_col)),
    )
    return planned_df.withColumn(
        copies_col, F.explode(F.array_repeat(F.lit(0), F.col(copies_col)))
    ).drop(copies_col)


def _key() -> Column:
    return row_key("doc_id", "text", "source")


@keeps_only_result
def _build_mix_plan(docs: DataFrame, mix: MixConfig) -> DataFrame:
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)
    ).cast("long")
    units_df = (
        docs.select(
            _key().alias("key"),
            "source",
            F.greatest(word_count, F.lit(0)).alias("size"),
        )
        .groupBy("key", "source", "size")
        .agg(F.sum("size").alias("words"))
    )
    units_df = with_salt(materialize(units_df))
    prob = F.col("probability")
    draw = uniform("key", seed=mix.seed)
    odds_ratio = F.coalesce(
        F.try_divide(draw * (1 - prob), (1 - draw) * prob), F.lit(_INFINITY_SENTINEL)
    )
    joined_df = join_salted(
        units_df, _build_sampling_design(units_df, mix), ["source", "size"]
    )
    ranked_df = with_running_aggregates(
        materialize(joined_df.withColumn("odds_ratio", odds_ratio)),
        ["source"],
        ["odds_ratio", "key"],
        rank=(F.sum, F.lit(1)),
        words_so_far=(F.sum, "words"),
    )
    # Including a document moves the running total closer to any target past the document's midpoint.
    excess = F.col("words_so_far") - F.col("words") / 2 - F.col("remainder")
    slack = F.col("target") * mix.tolerance
    max_excess = F.when(F.col("rank") <= F.col("sample_size"), slack).otherwise(-slack)
    copies = (F.col("whole") + ((prob > 0) & (excess <= max_excess)).cast("int")).cast(
        "int"
    )
    return ranked_df.select(
        "key",
        "size",
        "source_size",
        "target",
        "probability",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def _build_sampling_design(units_df: DataFrame, mix: MixConfig) -> DataFrame:
    """Compute full copies, inclusion probability and sample size per source and document size."""
    size_classes_df = materialize(
        units_df.groupBy("source", "size").agg(
            collect_salts(),
            F.count("*").alias("n_units"),
            F.sum("words").alias("class_words"),
        )
    )
    source_size = F.col("source_size")
    target = F.col("target")
    class_words = F.col("class_words")
    sources_df = (
        size_classes_df.groupBy("source")
        .agg(F.sum(class_words).alias("source_size"))
        .withColumn("weight", mix.weight())
        .withColumn(
            "budget", mix.budget * F.sum(source_size).over(Window.partitionBy())
        )
    )
    full_copies = F.floor(
        F.coalesce(F.try_divide(target, source_size), F.lit(0)) + _ROUNDING_TOLERANCE
    )
    targets_df = (
        _allocate_with_caps(
            sources_df, [], F.col("budget"), source_size * mix.max_copies, "target"
        )
        .select("source", "source_size", "target", full_copies.alias("whole"))
        .withColumn(
            "remainder", F.greatest(target - F.col("whole") * source_size, F.lit(0.0))
        )
    )
    weight = class_words * F.pow(F.greatest("size", F.lit(1)), mix.length_bias)
    weighted_df = null_safe_join(size_classes_df, targets_df, ["source"]).withColumn(
        "weight", weight
    )
    expected_count = F.sum(F.col("probability") * F.col("n_units")).over(
        Window.partitionBy("source")
    )
    return (
        _allocate_with_caps(
            weighted_df, ["source"], F.col("remainder"), class_words, "share"
        )
        .withColumn(
            "probability", F.coalesce(F.try_divide("share", class_words), F.lit(0.0))
        )
        .withColumn("sample_size", F.round(expected_count))
        .drop("n_units", "class_words", "weight", "share")
    )


def _allocate_with_caps(
    df: DataFrame,
    group_cols: Sequence[str],
    amount: Column,
    cap: Column,
    output_col: str,
) -> DataFrame:
    """Allocate each group's ``amount`` by ``weight``, redistributing any excess over a row's cap.

    Rows hit their caps in order of cap / weight. For each row, assuming all earlier rows are capped
    gives a candidate allocation per unit of weight. The true rate is the largest candidate.
    """
    group_window = Window.partitionBy(*group_cols)
    weight = F.col("weight")
    cap_per_weight = F.try_divide(cap, weight)
    uncapped_window = group_window.orderBy(cap_per_weight.desc_nulls_first())
    remaining = amount - (
        F.sum(cap).over(group_window) - F.sum(cap).over(uncapped_window)
    )
    candidates_df = df.withColumn(
        output_col, F.try_divide(remaining, F.sum(weight).over(uncapped_window))
    )
    rate = F.coalesce(F.max(output_col).over(group_window), F.lit(0.0))
    return candidates_df.withColumn(
        output_col, F.least(cap.cast("double"), rate * weight)
    )
