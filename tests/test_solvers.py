"""Test regression, allocation, connected components and change-point detection.

Results are checked against brute-force solutions or synthetic data with known ground truth.
"""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lanewise.operators.allocation import best_allocation
from lanewise.operators.components import connected_components
from lanewise.operators.effects import fit_effects
from lanewise.plans.delivery import causes, incidents, reallocation
from lanewise.sources import schemas
from tests.support import (
    assert_same_rows,
    day,
    make_dataframe,
    index_by_key,
    orders,
    query_with_fact,
    record,
    to_sorted_rows,
)

FACTORS = ["carrier_id", "dest_region", "product_id"]


def assert_ridge_solution(result, samples: pd.DataFrame, penalty: float) -> None:
    """Assert that the effects solve the ridge normal equations of the full design matrix."""
    levels = [(factor, level) for factor in FACTORS for level in set(samples[factor])]
    design = np.column_stack(
        [samples[f].to_numpy() == level for f, level in levels]
    ).astype(float)
    outcome = samples["y"].to_numpy(float)
    normal_matrix = design.T @ design + penalty * np.eye(len(levels))
    effects = np.linalg.solve(normal_matrix, design.T @ (outcome - outcome.mean()))

    actual = {row[:2]: row[2:] for row in to_sorted_rows(result)}
    assert actual.keys() == set(levels)
    for level, indicator, effect in zip(levels, design.T, effects):
        expected = (indicator.sum(), indicator @ outcome / indicator.sum(), effect)
        assert actual[level] == pytest.approx(expected, abs=2e-6)


@pytest.mark.parametrize("inputs", ["odd_dir", "medium_dir"])
def test_delay_effects_match_ridge_solution(spark, request, inputs):
    data_dir = request.getfixturevalue(inputs)
    samples = query_with_fact(
        data_dir,
        "SELECT *, delay_days > 0 AS y FROM fact WHERE delivered AND y IS NOT NULL",
    )
    result = causes.run_delay_effect_attribution(spark, data_dir)
    assert_ridge_solution(result, samples.to_pandas(), 10)


def test_fit_effects_handles_high_cardinality_regions(spark):
    rng = random.Random(3)
    regions_by_carrier = {
        "a": [None, *map(str, range(900))],
        None: [*map(str, range(800, 1_300))],
    }
    rows = [
        (
            carrier,
            rng.choice(regions_by_carrier[carrier]),
            rng.choice("pq"),
            int(rng.random() < risk),
        )
        for carrier, risk in [("a", 0.6), (None, 0.1)] * 2_000
    ]
    schema = schemas.build_schema(**dict.fromkeys(FACTORS, schemas.TEXT), y=schemas.INT)
    samples_df = make_dataframe(spark, rows, schema)
    result = fit_effects(samples_df, FACTORS[:2], FACTORS[2], F.col("y"), 4)
    assert_ridge_solution(result, pd.DataFrame(rows, columns=schema.names), 4)


def assert_plan_is_optimal(plan: pd.DataFrame) -> None:
    """Assert that the allocation is feasible and optimal.

    A feasible plan is optimal if and only if no cycle of reassignments between carriers has a
    positive gain.
    """
    carrier_index = {name: index for index, name in enumerate(plan.carrier_id.unique())}
    slack_node = len(carrier_index)
    gain = np.full((slack_node + 1, slack_node + 1), -np.inf)
    gain[slack_node, :slack_node] = 0
    for name, lanes in plan.groupby("carrier_id"):
        assert lanes.assigned.sum() <= lanes.room.sum() + 1e-6
        if lanes.assigned.sum() < lanes.room.sum() - 1e-6:
            gain[carrier_index[name], slack_node] = 0
    for _, lanes in plan.groupby("dest_region"):
        assert lanes.assigned.sum() == pytest.approx(lanes.supply.sum())
        assert lanes.assigned.min() >= -1e-6
        for source in lanes[lanes.assigned > 1e-6].itertuples():
            for target in lanes.itertuples():
                arc = carrier_index[source.carrier_id], carrier_index[target.carrier_id]
                gain[arc] = max(gain[arc], target.value - source.value - 1e-9)
    for via in range(slack_node + 1):
        gain = np.maximum(gain, gain[:, [via]] + gain[[via], :])
    assert gain.diagonal().max() <= 0


@pytest.mark.parametrize("inputs", ["odd_dir", "large_dir"])
def test_volume_plan_is_feasible_and_optimal(spark, request, inputs):
    data_dir = request.getfixturevalue(inputs)
    result = reallocation.run_carrier_volume_optimum(spark, data_dir).toArrow()
    expected_lanes = query_with_fact(
        data_dir,
        "SELECT dest_region, carrier_id, count(*) AS delivered_orders,"
        " avg(on_time::INTEGER) AS otdr"
        " FROM fact WHERE delivered AND dest_region IS NOT NULL AND carrier_id IS NOT NULL"
        " GROUP BY ALL HAVING delivered_orders >= 30",
    )
    assert expected_lanes.num_rows
    assert_same_rows(result.drop_columns("planned_orders"), expected_lanes)
    plan = result.to_pandas()
    volume = plan.delivered_orders
    assert_plan_is_optimal(
        plan.assign(
            value=plan.otdr,
            supply=0.2 * volume,
            room=0.4 * volume,
            assigned=plan.planned_orders - 0.8 * volume,
        )
    )


def test_allocation_is_optimal_with_many_regions(spark):
    rng = random.Random(5)
    rows = [
        (
            f"R{region}",
            f"K{carrier}",
            rng.random() / 2 + carrier / 20,
            volume,
            2 * volume,
        )
        for region in range(400)
        for carrier in rng.sample(range(6), rng.randint(1, 5))
        for volume in [rng.uniform(6, 60)]
    ]
    numeric_fields = dict.fromkeys(["value", "supply", "room"], schemas.DOUBLE)
    schema = schemas.build_schema(
        dest_region=schemas.TEXT, carrier_id=schemas.TEXT, **numeric_fields
    )
    assert_plan_is_optimal(
        best_allocation(make_dataframe(spark, rows, schema)).toPandas()
    )


def test_connected_components_on_chain_hub_and_random_edges(spark):
    rng = random.Random(11)
    nodes = rng.sample(range(10_000), 900)
    edges = [
        *zip(nodes[:300], nodes[1:301]),
        *((nodes[400], leaf) for leaf in nodes[401:500]),
    ]
    edges += [tuple(rng.choices(nodes[500:], k=2)) for _ in range(220)] + [
        (nodes[350],) * 2
    ]

    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )

    edges_df = make_dataframe(
        spark, edges, schemas.build_schema(a=schemas.INT, b=schemas.INT)
    )
    assert to_sorted_rows(connected_components(edges_df)) == expected


def test_incident_clusters_link_cells_by_shared_carrier_or_region(spark):
    connected_cells = [(n, f"K{n // 2}", f"R{(n + 1) // 2}") for n in range(12)]
    isolated_cells = [(0, "K7", "R7"), (2, "K7", "R7"), (13, "K5", "R6")]
    records = [
        record(f"{cell}{suffix}", str(day("2025-01-30", cell[0])), 9)
        | {"carrier_id": cell[1], "dest_region": cell[2]}
        for cell in connected_cells + isolated_cells
        for suffix in "ab"
    ]
    result = incidents.delay_incident_clusters(orders(spark, records))
    sizes_df = result.select("incident_no", "incident_cells").distinct()
    assert to_sorted_rows(sizes_df) == [(1, 12), (2, 1), (3, 1), (4, 1)]


def test_regime_changes_are_distinguished_from_seasonality_and_incidents(spark):
    row_id, date = F.col("id"), F.col("order_date")
    carrier = F.col("carrier_id")
    region = F.col("dest_region")

    def uplift_when(condition, uplift: float):
        return F.when(condition, uplift).otherwise(0)

    in_storm = date.between("2025-02-03", "2025-02-20")
    in_outage = date.between("2024-06-01", "2024-07-10")
    late_probability = (
        0.1
        + uplift_when(
            (F.month(date) == 12) | (F.month(date) == 11) & (F.day(date) > 15), 0.2
        )
        + uplift_when((region == "R0") & in_storm, 0.5)
        + uplift_when((carrier == "K2") & (region == "R1") & in_outage, 0.5)
        + uplift_when(
            (carrier == "K0") & (region == "R0") & (date >= "2025-08-11"), 0.12
        )
        + uplift_when((carrier == "K1") & (region == "R1") & (date < "2024-09-02"), 0.2)
    )
    is_late = F.pmod(F.xxhash64(row_id), F.lit(1000)) < 1000 * late_probability
    fact = (
        spark.range(6 * 900 * 30)
        .withColumns(
            {
                "carrier_id": F.concat(F.lit("K"), row_id % 3),
                "dest_region": F.concat(F.lit("R"), row_id % 2),
                "order_date": F.date_add(
                    F.lit(day("2024-01-01")), (row_id / 180).cast("int")
                ),
                "status": F.lit("Entregado"),
            }
        )
        .withColumns(
            {"promised_date": date, "delivered_date": date + is_late.cast("int")}
        )
    )
    changes = index_by_key(
        incidents.detect_lane_regime_changes(fact),
        "carrier_id",
        "dest_region",
        "direction",
    )

    expected = {
        ("K0", "R0", "worse"): ("2025-08-11", 0.1, 0.22),
        ("K1", "R1", "better"): ("2024-09-02", 0.3, 0.1),
    }
    assert changes.keys() == expected.keys()
    for key, (change_date, rate_before, rate_after) in expected.items():
        change = changes[key]
        assert abs((change["change_date"] - day(change_date)).days) <= 10
        assert change["earliest_date"] <= day(change_date) <= change["latest_date"]
        rates = change["late_rate_before"], change["late_rate_after"]
        assert rates == pytest.approx((rate_before, rate_after), abs=0.02)


def test_no_regime_change_when_delays_are_correlated_by_truckload(spark):
    truck_id = (F.col("id") / 40).cast("int")
    date = F.col("order_date")
    is_late = F.pmod(F.xxhash64(truck_id), F.lit(100)) < 20
    fact = (
        spark.range(40 * 12 * 900)
        .withColumns(
            {
                "carrier_id": F.concat(F.lit("K"), truck_id % 4),
                "dest_region": F.lit("North"),
                "order_date": F.date_add(
                    F.lit(day("2024-01-01")), (truck_id / 12).cast("int")
                ),
                "status": F.lit("Entregado"),
            }
        )
        .withColumns(
            {"promised_date": date, "delivered_date": date + is_late.cast("int")}
        )
    )
    assert incidents.detect_lane_regime_changes(fact).collect() == []


def test_no_regime_change_for_edge_case_rows_with_stable_late_rate(spark, odd_dir):
    assert incidents.run_lane_regime_changes(spark, odd_dir).collect() == []
