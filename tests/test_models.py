"""Test the models for holdout accuracy, determinism and data leakage."""

from datetime import datetime
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lanewise import catalog
from lanewise.models import (
    delivery_days,
    freight,
    order_risk,
    repurchase,
    segments,
    volume,
)
from lanewise.models.classifier import predict_probability, train_classifier
from lanewise.models.quantile_tree import predict_quantile, train_quantile_tree
from lanewise.sources import schemas
from tests.support import (
    assert_same_rows,
    day,
    make_dataframe,
    index_by_key,
    add_sequence_numbers,
    orders,
    query_with_fact,
    record,
    to_sorted_rows,
    write_inputs,
)

CUTOFF = "DATE '2026-01-01'"
DELIVERIES_FROM_CLAUSE = "FROM fact WHERE delivered AND actual_days >= 0"

# Per model: reference SQL for the observed columns, and the prediction column with its valid range.
EXPECTED = {
    "late_risk_model": (
        "SELECT order_id, delay_days > 0 AS is_late FROM fact"
        f" WHERE delivered AND delay_days IS NOT NULL AND order_date >= {CUTOFF}",
        ("late_probability", 0, 1),
    ),
    "cancellation_risk_model": (
        "SELECT order_id, sales_amount, cancelled AS is_cancelled FROM fact"
        f" WHERE order_date >= {CUTOFF}",
        ("cancel_probability", 0, 1),
    ),
    "transit_days_model": (
        f"SELECT order_id, actual_days {DELIVERIES_FROM_CLAUSE} AND order_date >= {CUTOFF}",
        ("predicted_days", 0, 400),
    ),
    "promise_days_model": (
        f"SELECT order_id, actual_days {DELIVERIES_FROM_CLAUSE} AND order_date >= {CUTOFF}",
        ("recommended_days", 1, 400),
    ),
    "freight_cost_imputation": (
        "SELECT order_id, shipping_cost FROM fact",
        ("estimated_cost", 0, 150),
    ),
    "repurchase_model": (
        "SELECT customer_id, count(*) FILTER (order_date < '2026-04-01') AS past_orders,"
        " bool_or(order_date BETWEEN '2026-04-01' AND '2026-06-30') AS ordered_again"
        " FROM fact WHERE customer_id IS NOT NULL GROUP BY ALL HAVING past_orders > 0",
        ("repurchase_probability", 0, 1),
    ),
    "regional_volume_forecast": (
        "SELECT dest_region, date, count(*) FILTER (order_date = date) AS actual_orders"
        " FROM fact, calendar"
        " WHERE dest_region IS NOT NULL AND date BETWEEN '2026-06-01' AND '2026-06-28'"
        " GROUP BY ALL HAVING min(order_date) < '2026-06-01'",
        ("forecast_orders", 0, 100),
    ),
    "customer_clusters": (
        "SELECT customer_id, count(*) AS total_orders, sum(sales_amount) AS total_sales,"
        " DATE '2026-06-30' - max(order_date) AS recency_days, avg(late::INTEGER) AS late_share"
        " FROM fact WHERE customer_id IS NOT NULL GROUP BY ALL",
        ("cluster", 0, 5),
    ),
}


def assert_rows_and_range(result, name: str, data_dir: str) -> pd.DataFrame:
    query, (prediction_col, low, high) = EXPECTED[name]
    table = result.toArrow()
    expected = query_with_fact(data_dir, query)
    assert_same_rows(table.select(expected.column_names), expected)
    assert all(low <= value <= high for value in table[prediction_col].to_pylist())
    return table.to_pandas()


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def query_scalar(data_dir: str, query: str) -> float:
    return float(query_with_fact(data_dir, query)[0][0].as_py())


@pytest.mark.parametrize("name", EXPECTED)
def test_models_score_all_edge_case_rows(spark, odd_dir, name):
    assert len(
        assert_rows_and_range(catalog.jobs()[name].run(spark, odd_dir), name, odd_dir)
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_models_score_single_order_without_history(spark, tmp_path, name):
    data_dir = write_inputs(
        tmp_path, staging_shipments=add_sequence_numbers([record("A", "2026-03-02")])
    )
    assert len(
        assert_rows_and_range(catalog.jobs()[name].run(spark, data_dir), name, data_dir)
    )


def test_models_learn_synthetic_slow_and_expensive_lane(spark, tmp_path):
    def make_shipment(index: int, order_date: str) -> dict:
        region, transit_days, cost = (
            ("Island", 9, 40) if index % 4 == 0 else ("North", 2, 5)
        )
        return record(
            f"{region}{index}",
            order_date,
            transit_days,
            dest_region=region,
            shipping_cost=cost,
        )

    train_records = [
        make_shipment(index, str(day("2025-01-01", index % 365)))
        for index in range(2, 1200)
    ]
    holdout_records = [
        make_shipment(index, "2026-02-02") | {"shipping_cost": None} for index in (0, 1)
    ]
    data_dir = write_inputs(
        tmp_path,
        staging_shipments=add_sequence_numbers(train_records + holdout_records),
    )

    def get_predictions(name: str, column: str) -> list:
        result = index_by_key(catalog.jobs()[name].run(spark, data_dir), "order_id")
        return [result[order["order_id"]][column] for order in holdout_records]

    assert get_predictions("late_risk_model", "late_probability") == pytest.approx(
        [1, 0], abs=0.1
    )
    assert get_predictions("promise_days_model", "recommended_days") == [9, 2]
    assert get_predictions("freight_cost_imputation", "completed_margin") == [0, 35]


def test_volume_forecast_captures_weekly_and_yearly_seasonality(spark):
    date = F.date_add(F.lit(day("2024-06-03")), F.col("id").cast("int"))
    base_volume = F.when(F.weekday(date) < 5, 100).otherwise(20)
    daily_volume = base_volume * F.when(F.month(date) == 6, 2).otherwise(1)
    fact = spark.range(756).select(
        date.alias("order_date"),
        F.explode(F.array_repeat(F.lit("North"), daily_volume)).alias("dest_region"),
    )
    forecast = volume.regional_volume_forecast(fact).toPandas()
    assert set(forecast.actual_orders) == {40, 200}
    assert np.allclose(forecast.forecast_orders, forecast.actual_orders, rtol=0.05)


def test_late_risk_meets_auc_and_calibration_thresholds(spark, medium_dir):
    scored = order_risk.run_late_risk_model(spark, medium_dir).toPandas()
    assert area_under_roc(scored.is_late, scored.late_probability) >= 0.68
    assert scored.late_probability.mean() == pytest.approx(
        scored.is_late.mean(), abs=0.03
    )


def test_cancellation_risk_meets_auc_and_calibration_thresholds(spark, medium_dir):
    scored = order_risk.run_cancellation_risk_model(spark, medium_dir).toPandas()
    assert area_under_roc(scored.is_cancelled, scored.cancel_probability) >= 0.68
    assert scored.cancel_probability.mean() == pytest.approx(
        scored.is_cancelled.mean(), abs=0.01
    )
    expected_sales_at_risk = scored.cancel_probability * scored.sales_amount.astype(
        float
    )
    assert np.allclose(scored.sales_at_risk, expected_sales_at_risk)


def test_repurchase_model_meets_auc_and_calibration_thresholds(spark, medium_dir):
    scored = repurchase.run_repurchase_model(spark, medium_dir).toPandas()
    probabilities = scored.repurchase_probability
    assert area_under_roc(scored.ordered_again, probabilities) >= 0.72
    assert probabilities.mean() == pytest.approx(scored.ordered_again.mean(), abs=0.05)


def test_transit_days_model_outperforms_median_baseline(spark, medium_dir):
    scored = delivery_days.run_transit_days_model(spark, medium_dir).toPandas()
    baseline = query_scalar(
        medium_dir,
        f"SELECT median(actual_days) {DELIVERIES_FROM_CLAUSE} AND order_date < {CUTOFF}",
    )
    mae = (scored.actual_days - scored.predicted_days).abs().mean()
    assert mae <= 0.75 * (scored.actual_days - baseline).abs().mean()


def test_promise_days_model_meets_coverage_and_outperforms_constant_baseline(
    spark, medium_dir
):
    scored = delivery_days.run_promise_days_model(spark, medium_dir).toPandas()
    baseline = query_scalar(
        medium_dir,
        f"SELECT quantile_disc(actual_days, 0.9) {DELIVERIES_FROM_CLAUSE} AND order_date < {CUTOFF}",
    )

    def pinball_loss(promised_days) -> float:
        residuals = scored.actual_days - promised_days
        return np.maximum(9 * residuals, -residuals).sum()

    assert (scored.actual_days <= scored.recommended_days).mean() >= 0.9
    assert pinball_loss(scored.recommended_days) <= 0.9 * pinball_loss(baseline)


def test_freight_imputation_outperforms_median_baseline(spark, medium_dir):
    estimates = freight.run_freight_cost_imputation(spark, medium_dir).toPandas()
    facts = query_with_fact(
        medium_dir,
        f"SELECT order_id, order_date >= {CUTOFF} AS is_recent,"
        " sales_amount - product_cost AS gross FROM fact",
    )
    joined = (
        estimates.merge(facts.to_pandas(), on="order_id")
        .set_index("order_id")
        .astype(float)
    )
    train = joined[joined.is_recent == 0]
    holdout = joined[joined.is_recent == 1]
    mae = (holdout.shipping_cost - holdout.estimated_cost).abs().mean()
    assert (
        mae <= 0.3 * (holdout.shipping_cost - train.shipping_cost.median()).abs().mean()
    )
    expected_margin = joined.gross - joined.shipping_cost.fillna(joined.estimated_cost)
    assert np.allclose(joined.completed_margin, expected_margin, equal_nan=True)


def test_volume_forecast_outperforms_four_week_mean_baseline(spark, large_dir):
    forecast = volume.run_regional_volume_forecast(spark, large_dir).toPandas()
    baseline = query_with_fact(
        large_dir,
        "SELECT dest_region, count(*) FILTER (order_date BETWEEN '2026-05-04' AND '2026-05-31')"
        " / 28 AS flat FROM fact GROUP BY ALL",
    )
    joined = forecast.merge(baseline.to_pandas(), on="dest_region")
    total_abs_error = (joined.actual_orders - joined.forecast_orders).abs().sum()
    assert total_abs_error <= 0.6 * (joined.actual_orders - joined.flat).abs().sum()


@pytest.mark.parametrize("inputs", ["small_dir", "medium_dir"])
def test_clusters_are_compact_and_converged(spark, request, inputs):
    customers = segments.run_customer_clusters(
        spark, request.getfixturevalue(inputs)
    ).toPandas()
    features = customers[
        ["total_orders", "total_sales", "recency_days", "late_share"]
    ].astype(float)
    features[["total_orders", "total_sales"]] = np.log(
        features[["total_orders", "total_sales"]]
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers.cluster).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert list(centroids.index) == list(range(6))
    assert centroids.total_sales.idxmax() == 0
    assert (squared_distances.argmin(axis=1) == customers.cluster).mean() >= 0.98
    assert (
        squared_distances[features.index, customers.cluster].sum()
        <= 0.4 * (features**2).sum().sum()
    )


def test_clustering_handles_fewer_distinct_points_than_clusters(spark):
    records = [
        record(f"O{n}", customer_id=f"C{n}", sales_amount=10 + n % 2) for n in range(20)
    ]
    clusters = segments.customer_clusters(orders(spark, records))
    assert set(to_sorted_rows(clusters.select("total_sales", "cluster"))) == {
        (11, 0),
        (10, 1),
    }


# Per model: a cutoff date, and overrides for orders on or after it that must not affect predictions.
FUTURE_VALUES = {"delivered_date": "2028-01-01", "received_at": datetime(2028, 1, 2)}
LEAKAGE_CASES = {
    "late_risk_model": ("2026-01-01", FUTURE_VALUES),
    "cancellation_risk_model": ("2026-01-01", FUTURE_VALUES | {"status": "Cancelado"}),
    "transit_days_model": ("2026-01-01", FUTURE_VALUES),
    "promise_days_model": ("2026-01-01", FUTURE_VALUES),
    "freight_cost_imputation": ("2026-01-01", {"shipping_cost": Decimal(999)}),
    "repurchase_model": ("2026-04-01", {"customer_id": "Newcomer"}),
    "regional_volume_forecast": ("2026-06-01", {"dest_region": "Elsewhere"}),
    "customer_clusters": ("2026-07-01", {}),
}


@pytest.mark.parametrize("name", LEAKAGE_CASES)
def test_predictions_are_independent_of_future_data_and_row_order(
    spark, small_dir, tmp_path, name
):
    tables = {
        table: pq.read_table(f"{small_dir}/{table}.parquet").to_pylist()[::-1]
        for table in schemas.INPUTS
    }
    cutoff_date, overrides = LEAKAGE_CASES[name]
    for shipment in tables["staging_shipments"]:
        if (shipment["order_date"] or "") >= cutoff_date:
            shipment.update(overrides)

    prediction_col = EXPECTED[name][1][0]
    num_key_cols = 2 if name == "regional_volume_forecast" else 1
    data_dirs = (small_dir, write_inputs(tmp_path, **tables))
    results = [catalog.jobs()[name].run(spark, data_dir) for data_dir in data_dirs]
    original, perturbed = (
        index_by_key(result, *result.columns[:num_key_cols]) for result in results
    )
    assert original
    assert all(
        perturbed[key][prediction_col] == row[prediction_col]
        for key, row in original.items()
    )


def test_scoring_uses_latest_saved_classifier(spark, tmp_path):
    features_df = make_dataframe(
        spark, [("a",), ("b",)] * 200, schemas.build_schema(kind=schemas.TEXT)
    )
    scoring_df = make_dataframe(
        spark, [("a",), ("b",), ("unseen",), (None,)], features_df.schema
    )
    for positive, negative in ("ab", "ba"):
        train_df = features_df.withColumn("outcome", features_df.kind == positive)
        train_classifier(train_df, ["kind"], "outcome", str(tmp_path))
        probabilities = dict(
            to_sorted_rows(predict_probability(scoring_df, str(tmp_path), "chance"))
        )
        assert probabilities[positive] > 0.85 and probabilities[negative] < 0.15
        assert (
            probabilities["unseen"]
            == probabilities[None]
            == pytest.approx(0.5, abs=0.01)
        )


def test_quantile_tree_falls_back_to_most_specific_group_with_enough_samples(
    spark, tmp_path
):
    schema = schemas.build_schema(
        wide=schemas.TEXT, narrow=schemas.TEXT, days=schemas.INT
    )
    rows = (
        [("a", "x", 1)] * 3
        + [("a", None, 5)] * 4
        + [("a", "rare", 50)]
        + [("b", "x", 9)] * 9
    )
    train_df = make_dataframe(spark, rows, schema)
    train_quantile_tree(
        train_df, ["wide", "narrow"], train_df.days, 0.5, 3, str(tmp_path)
    )

    expected = [
        ("a", "x", 1),
        ("a", None, 5),
        ("a", "rare", 5),
        ("a", "new", 5),
        (None, "x", 9),
    ]
    predictions_df = predict_quantile(
        make_dataframe(spark, expected, schema), ["wide", "narrow"], str(tmp_path)
    )
    assert [row.estimate - row.days for row in predictions_df.collect()] == [0] * len(
        expected
    )
