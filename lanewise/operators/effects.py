"""Additive effects of categorical factors on an outcome, fitted by ridge regression.

The normal equations form a sparse matrix of co-occurrence counts between levels. The factor with
the highest cardinality is eliminated, since its effects follow directly from the others. The
reduced system is solved by the preconditioned conjugate gradient method. All matrices and vectors
are DataFrames, so every factor may have any number of levels.
"""

from collections.abc import Iterable, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.sources.scratch import (
    materialize_and_release,
    keeps_only_result,
    materialize,
)

# The solver stops once every effect is guaranteed to be within this of the exact solution.
_TOLERANCE = 1e-6
_MAX_PASSES = 500


@keeps_only_result
def fit_effects(
    rows: DataFrame, narrow: Sequence[str], wide: str, outcome: Column, penalty: float
) -> DataFrame:
    """Return the ``rows`` count, ``mean`` outcome and ``effect`` per ``factor`` and ``level``.

    Each row is predicted as the overall mean plus its effects. The fit minimises the squared error
    plus ``penalty`` times the sum of squared effects. Factors are string columns, and null counts
    as a level. ``wide`` should be the factor with the highest cardinality.
    """
    if penalty <= 0:
        raise ValueError("Without a positive penalty the effects are not unique")
    factors = [*narrow, wide]
    cells_df = materialize(
        rows.groupBy(*factors).agg(
            F.count("*").alias("rows"), F.sum(outcome).alias("total")
        )
    )
    overall_mean = cells_df.agg(F.sum("total") / F.sum("rows")).scalar()
    levels_df = materialize(
        cells_df.select(
            F.explode(F.array(*map(_factor_level, factors))).alias("id"),
            "rows",
            "total",
        )
        .groupBy("id")
        .agg(F.sum("rows").alias("rows"), F.sum("total").alias("total"))
        .withColumn("surplus", F.col("total") - F.col("rows") * overall_mean)
        .withColumn("weight", F.col("rows") + float(penalty))
    )
    system = _ReducedNormalEquations(cells_df, levels_df, narrow, wide)
    narrow_effects = _solve_conjugate_gradient(system, penalty)
    return levels_df.join(
        narrow_effects.unionByName(system.wide_effects(narrow_effects)), "id"
    ).select(
        "id.*",
        "rows",
        (F.col("total") / F.col("rows")).alias("mean"),
        F.col("x").alias("effect"),
    )


class _ReducedNormalEquations:
    """Normal equations with the wide factor eliminated. Vectors have columns ``id`` and ``x``."""

    def __init__(
        self,
        cells_df: DataFrame,
        levels_df: DataFrame,
        narrow: Sequence[str],
        wide: str,
    ):
        is_wide = F.col("id.factor") == wide
        self.levels = levels_df.where(~is_wide).select("id", "surplus", "weight")
        self._wide_alone = _to_vector(
            levels_df.where(is_wide), F.col("surplus") / F.col("weight")
        )
        factor_pairs = [
            *permutations(narrow, 2),
            *((wide, factor) for factor in narrow),
        ]
        self._onto_narrow = materialize(
            _build_cooccurrence_matrix(cells_df, factor_pairs)
        )
        self._onto_wide = materialize(
            self._onto_narrow.join(levels_df.where(is_wide), "id").select(
                F.col("target").alias("id"),
                F.col("id").alias("target"),
                (-F.col("entry") / F.col("weight")).alias("entry"),
            )
        )

    def right_side(self) -> DataFrame:
        """Return the right-hand side: each ``surplus`` less what the wide factor alone explains."""
        wide_correction = _to_vector(
            _matvec_terms(self._onto_narrow, self._wide_alone), -F.col("x")
        )
        return _summed(_to_vector(self.levels, F.col("surplus")).union(wide_correction))

    def coupling(self, effects: DataFrame) -> DataFrame:
        """Multiply the system matrix by ``effects``, excluding the diagonal ``weight`` term."""
        wide_vector = _summed(_matvec_terms(self._onto_wide, effects))
        return _summed(_matvec_terms(self._onto_narrow, effects.union(wide_vector)))

    def wide_effects(self, effects: DataFrame) -> DataFrame:
        """Solve for the wide factor's effects, given those of the narrow factors."""
        return _summed(self._wide_alone.union(_matvec_terms(self._onto_wide, effects)))


def _solve_conjugate_gradient(
    system: _ReducedNormalEquations, penalty: float
) -> DataFrame:
    residual = F.col("residual")
    direction = F.col("direction")
    preconditioned = residual / F.col("weight")
    matvec = F.col("x") + F.col("weight") * direction
    materialized_df = materialize(system.levels.join(system.right_side(), "id"))
    initial_values = {
        "effect": F.lit(0.0),
        "residual": F.col("x"),
        "direction": F.lit(0.0),
    }
    state_df = materialized_df.withColumns(initial_values)
    previous_rho = 1.0
    for _ in range(_MAX_PASSES):
        rho, squared_norm = state_df.agg(
            F.sum(residual * preconditioned), F.sum(residual**2)
        ).first()
        # Every eigenvalue is at least the penalty, so the residual norm bounds the error.
        if not squared_norm or squared_norm**0.5 <= penalty * _TOLERANCE:
            return _to_vector(state_df, F.col("effect"))
        state_df = state_df.withColumn(
            "direction", preconditioned + direction * rho / previous_rho
        )
        coupling_df = system.coupling(_to_vector(state_df, direction))
        materialized_df = materialize_and_release(
            materialized_df, state_df.drop("x").join(coupling_df, "id")
        )
        step_size = rho / materialized_df.agg(F.sum(direction * matvec)).first()[0]
        state_df = materialized_df.withColumns(
            {
                "effect": F.col("effect") + step_size * direction,
                "residual": residual - step_size * matvec,
            }
        )
        previous_rho = rho
    raise RuntimeError(f"The effects have not converged in {_MAX_PASSES} passes")


def _factor_level(factor: str) -> Column:
    return F.struct(F.lit(factor).alias("factor"), F.col(factor).alias("level"))


def _build_cooccurrence_matrix(
    cells_df: DataFrame, factor_pairs: Iterable[tuple[str, str]]
) -> DataFrame:
    """Build the matrix whose ``entry`` counts the rows with both levels ``id`` and ``target``."""
    level_pairs = [
        F.struct(_factor_level(a).alias("id"), _factor_level(b).alias("target"))
        for a, b in factor_pairs
    ]
    pairs_df = cells_df.select(F.inline(F.array(*level_pairs)), "rows")
    return pairs_df.groupBy("id", "target").agg(F.sum("rows").alias("entry"))


def _to_vector(rows: DataFrame, value: Column) -> DataFrame:
    return rows.select("id", value.alias("x"))


def _matvec_terms(matrix: DataFrame, vector: DataFrame) -> DataFrame:
    """Return the unsummed terms of a matrix-vector product."""
    product = (F.col("entry") * F.col("x")).alias("x")
    return matrix.join(vector, "id").select(F.col("target").alias("id"), product)


def _summed(terms: DataFrame) -> DataFrame:
    return terms.groupBy("id").agg(F.sum("x").alias("x"))
