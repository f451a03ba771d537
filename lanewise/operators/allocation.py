"""Optimal allocation of regional volume to carriers under capacity constraints.

This is a transportation problem with one variable per lane, solved by Dantzig-Wolfe decomposition
(1960). Given a price on each carrier's capacity, each region independently assigns all its supply
to the carrier with the highest value net of price. Spark solves these subproblems for all regions
and returns only the totals per carrier. A small master linear programme finds the best feasible
convex combination of the solutions so far, and its shadow prices guide the next iteration.

Each combination gives a lower bound on the gain, and each price vector gives an upper bound. The
search stops when the bounds converge. Only per-carrier aggregates are collected to the driver.
"""

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.sources.scratch import keeps_only_result, materialize

_PRICES_PER_PASS = 96
_MAX_PASSES = 300
_TOLERANCE = 1e-11


@keeps_only_result
def best_allocation(lanes: DataFrame, optimality: float = 1 - 1e-9) -> DataFrame:
    """Add the ``assigned`` volume per lane that maximises the sum of ``assigned * value``.

    Each lane (``dest_region``, ``carrier_id``) adds ``supply`` to the volume its region must
    allocate, and ``room`` (at least ``supply``) to its carrier's total capacity.
    The gain over the current allocation is at least ``optimality`` times the optimal gain.
    """
    lanes = materialize(lanes)
    supply = F.col("supply")
    totals = lanes.groupBy("carrier_id").agg(
        *map(F.sum, [supply, "room", supply * F.col("value")])
    )
    carriers = sorted(totals.collect())
    if not carriers:
        return lanes.withColumn("assigned", supply)
    carrier_ids, base_loads, capacity, base_values = map(list, zip(*carriers))

    carrier_index = (
        F.array_position(F.lit(carrier_ids), F.col("carrier_id")) - 1
    ).cast("int")
    lane = F.struct(carrier_index.alias("_carrier"), *lanes.columns)
    regions = materialize(
        lanes.groupBy("dest_region").agg(
            F.sum(supply).alias("volume"), F.collect_list(lane).alias("lanes")
        )
    )
    prices, weights = _solve_price_mixture(
        regions, np.array(base_loads), np.array(capacity), sum(base_values), optimality
    )

    best_carriers = F.transform(
        _constant(prices), lambda price_vector: _best_response(price_vector)["_carrier"]
    )
    lane_weights = F.zip_with(
        "chosen",
        _constant(weights),
        lambda carrier, weight: F.when(carrier == F.col("_carrier"), weight).otherwise(
            0.0
        ),
    )
    reallocated = F.col("volume") * F.aggregate(
        lane_weights, F.lit(0.0), lambda acc, weight: acc + weight
    )
    assigned = reallocated + supply * max(1 - float(weights.sum()), 0.0)
    return regions.select(
        "volume", best_carriers.alias("chosen"), F.inline("lanes")
    ).select(*lanes.columns, assigned.alias("assigned"))


def _solve_price_mixture(
    regions: DataFrame,
    base_loads: np.ndarray,
    capacity: np.ndarray,
    base_value: float,
    optimality: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return price vectors and the fraction of supply each allocates. The rest is not moved."""
    scale = base_loads.sum() or 1.0
    spare_capacity = np.maximum(capacity - base_loads, 0) / scale
    rng = np.random.RandomState(0)
    best_prices = np.zeros(len(base_loads))
    upper_bound = np.inf
    price_history = np.empty((0, len(base_loads)))
    load_deltas = np.empty((0, len(base_loads)))
    gains = np.empty(0)
    prices = best_prices[None]
    for _ in range(_MAX_PASSES):
        loads, values = _evaluate_prices(regions, prices)
        new_load_deltas = (loads - base_loads) / scale
        new_gains = (values - base_value) / scale
        bounds = new_gains + (prices * (spare_capacity - new_load_deltas)).sum(axis=1)
        if bounds.min() < upper_bound:
            upper_bound = bounds.min()
            best_prices = prices[bounds.argmin()]

        price_history = np.vstack([price_history, prices])
        load_deltas = np.vstack([load_deltas, new_load_deltas])
        gains = np.append(gains, new_gains)
        weights, shadow_prices = _solve_simplex(
            gains,
            np.c_[load_deltas, np.ones(len(gains))].T,
            np.append(spare_capacity, 1),
        )
        if weights @ gains >= optimality * upper_bound - 10 * _TOLERANCE:
            return price_history[weights > 0], weights[weights > 0]

        # Shadow prices oscillate, so sample most candidates between them and the best prices so far.
        steps = rng.normal(0.5, 0.7, (_PRICES_PER_PASS, len(base_loads)))
        steps *= rng.rand(_PRICES_PER_PASS, 1)
        steps[0] = 1
        prices = np.maximum(best_prices + steps * (shadow_prices[:-1] - best_prices), 0)
    raise RuntimeError(f"The allocation has not converged in {_MAX_PASSES} passes")


def _best_response(prices: Column) -> Column:
    """Return the ``_carrier`` and ``value`` of the region's lane with the highest net value."""

    def score_lane(lane: Column) -> Column:
        carrier, value = lane["_carrier"], lane["value"]
        return F.struct(value - prices[carrier], carrier, value)

    return F.array_max(F.transform("lanes", score_lane))


def _evaluate_prices(
    regions: DataFrame, prices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the volume per carrier and the total value for each price vector."""
    totals = (
        regions.select("*", F.posexplode(_constant(prices)).alias("trial", "prices"))
        .select("trial", "volume", _best_response(F.col("prices")).alias("best"))
        .groupBy("trial", "best._carrier")
        .agg(F.sum("volume"), F.sum(F.col("volume") * F.col("best.value")))
    )
    loads, values = np.zeros((2, *prices.shape))
    for trial, carrier, volume, value in totals.collect():
        loads[trial, carrier], values[trial, carrier] = volume, value
    return loads, values.sum(axis=1)


def _constant(values: np.ndarray) -> Column:
    data_type = "array<" * values.ndim + "double" + ">" * values.ndim
    return F.from_json(F.lit(json.dumps(values.tolist())), data_type)


def _solve_simplex(
    gains: np.ndarray, constraints: np.ndarray, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Maximise ``gains @ x`` subject to ``x >= 0`` and ``constraints @ x <= limits``.

    Return the solution and the shadow prices.
    """
    tableau = np.vstack(
        [np.c_[constraints, np.eye(len(limits)), limits], np.r_[-gains, 0 * limits, 0]]
    )
    basis = len(gains) + np.arange(len(limits))
    slack_cols = slice(len(gains), -1)
    while tableau[-1, entering := tableau[-1, :-1].argmin()] < -_TOLERANCE:
        rows = np.flatnonzero(tableau[:-1, entering] > 100 * _TOLERANCE)
        ratios = (
            np.c_[tableau[rows, -1], tableau[rows, slack_cols]]
            / tableau[rows, entering, None]
        )
        # Break ties lexicographically on the slack columns to prevent cycling.
        leaving = rows[np.lexsort(ratios.round(13).T[::-1])[0]]
        pivot_row = tableau[leaving] / tableau[leaving, entering]
        tableau -= np.outer(tableau[:, entering], pivot_row)
        tableau[leaving], basis[leaving] = pivot_row, entering
    solution = np.zeros(tableau.shape[1])
    solution[basis] = np.maximum(tableau[:-1, -1], 0)
    return solution[: len(gains)], np.maximum(tableau[-1, slack_cols], 0)
