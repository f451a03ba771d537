"""Test sketches, samples and confidence intervals against exact results."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lanewise.plans.commercial import margins, reach
from lanewise.plans.delivery import causes, compliance
from lanewise.sources.warehouse import read_orders, read_star
from tests.support import index_by_key, query_with_fact, to_sorted_rows


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_counts_close(
    result, exact, key_cols: tuple[str, ...], count_col: str, estimate_col: str
) -> None:
    result = index_by_key(result, *key_cols)
    exact = index_by_key(exact, *key_cols)
    assert result.keys() == exact.keys()
    for group, row in exact.items():
        assert result[group][count_col] == row["orders"]
        assert result[group][estimate_col] == pytest.approx(row["customers"], rel=0.03)


def test_approx_active_customers(spark, data_dir):
    exact = query_with_fact(
        data_dir,
        "SELECT grain, date_trunc(grain, order_date)::DATE AS period_start, dest_region,"
        " count(*) AS orders, count(DISTINCT customer_id) AS customers"
        " FROM fact, unnest(['month', 'quarter', 'year']) AS grains (grain)"
        " WHERE customer_id IS NOT NULL GROUP BY ALL",
    )
    result = reach.run_approx_active_customers(spark, data_dir)
    key_cols = ("grain", "period_start", "dest_region")
    assert_counts_close(result, exact, key_cols, "total_orders", "active_customers")


def test_approx_delayed_customers_rolling(spark, data_dir):
    exact = query_with_fact(
        data_dir,
        "SELECT carrier_id, date, count(*) AS orders, count(DISTINCT customer_id) AS customers"
        " FROM fact JOIN calendar ON delivered_date BETWEEN date - 29 AND date"
        " WHERE late AND customer_id IS NOT NULL AND date <= '2026-06-30' GROUP BY ALL",
    )
    result = reach.run_approx_delayed_customers_rolling(spark, data_dir)
    assert_counts_close(
        result, exact, ("carrier_id", "date"), "late_orders", "delayed_customers"
    )


def test_high_cardinality_sketches_are_accurate_and_independent_of_partitioning(spark):
    fact_df = spark.range(400_000).select(
        F.concat(F.lit("C"), F.col("id") % 150_001).alias("customer_id"),
        F.lit("North").alias("dest_region"),
        F.make_date(F.lit(2025), (F.col("id") % 12 + 1).cast("int"), F.lit(1)).alias(
            "order_date"
        ),
    )
    estimates = to_sorted_rows(reach.approx_active_customers(fact_df))
    assert estimates == to_sorted_rows(
        reach.approx_active_customers(fact_df.repartition(3))
    )
    grain, _, _, orders, customers = estimates[-1]
    assert (grain, orders) == ("year", 400_000)
    assert customers == pytest.approx(150_001, rel=0.03)


def test_margin_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact = query_with_fact(
        data_dir,
        "SELECT category, year(order_date) AS year, list(margin ORDER BY margin) AS margins"
        " FROM wide_fact WHERE margin IS NOT NULL GROUP BY ALL",
    )
    exact = index_by_key(exact, "category", "year")
    result = index_by_key(
        margins.run_approx_margin_quantiles(spark, data_dir), "category", "year"
    )
    assert result.keys() == exact.keys()
    for group, row in result.items():
        values = exact[group]["margins"]
        assert row["total_orders"] == len(values)
        for name, quantile in (
            ("margin_p05", 0.05),
            ("margin_p50", 0.5),
            ("margin_p95", 0.95),
        ):
            ranks = [rank for rank, value in enumerate(values, 1) if value == row[name]]
            assert (
                min(abs(rank - quantile * len(values)) for rank in ranks)
                <= 0.002 * len(values) + 1
            )


def test_approx_top_late_products(spark, data_dir):
    exact = dict(
        to_sorted_rows(
            query_with_fact(
                data_dir,
                "SELECT product_id, count(*) AS n FROM fact"
                " WHERE late AND product_id IS NOT NULL GROUP BY ALL",
            )
        )
    )
    total = sum(exact.values())
    result = index_by_key(
        causes.run_approx_top_late_products(spark, data_dir), "product_id"
    )
    assert result.keys() >= {
        product for product, count in exact.items() if count >= 0.005 * total
    }
    for product, row in result.items():
        assert exact[product] >= 0.004 * total
        assert abs(row["late_orders"] - exact[product]) <= 0.0005 * total
        assert row["all_late_orders"] == total


def test_approx_top_late_products_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    product = (
        F.when(row_id % 200 == 0, "half a percent")
        .when(row_id % 260 == 1, "too rare")
        .otherwise(row_id.cast("string"))
    )
    fact_df = spark.range(300_000).select(
        product.alias("product_id"),
        F.lit("Entregado").alias("status"),
        F.lit(None).cast("date").alias("promised_date"),
        F.lit("2025-01-01").cast("date").alias("delivered_date"),
    )
    [(product_id, count, total)] = to_sorted_rows(
        causes.approx_top_late_products(fact_df)
    )
    assert (product_id, total) == ("half a percent", 300_000)
    assert abs(count - 1500) <= 150


def test_audit_sample_is_complete_unbiased_and_reproducible(spark, data_dir):
    late_orders = query_with_fact(
        data_dir,
        "SELECT order_id, dest_region, carrier_id, promised_date, delivered_date,"
        " count(*) OVER lane AS lane_late_orders,"
        " lane_late_orders / least(lane_late_orders, 20) AS weight,"
        " (row_number() OVER (lane ORDER BY ingest_seq) - 0.5) / lane_late_orders AS place"
        " FROM fact WHERE late WINDOW lane AS (PARTITION BY dest_region, carrier_id)",
    )
    late_orders = index_by_key(late_orders, "order_id")
    sample = index_by_key(compliance.run_lane_audit_sample(spark, data_dir), "order_id")

    assert all(
        row.items() <= late_orders[order_id].items() for order_id, row in sample.items()
    )
    assert sum(row["weight"] for row in sample.values()) == pytest.approx(
        len(late_orders)
    )
    mean_relative_rank = np.mean(
        [late_orders[order_id]["place"] for order_id in sample]
    )
    assert abs(mean_relative_rank - 0.5) <= 1 / math.sqrt(len(sample))

    shuffled_df = read_orders(spark, data_dir).repartition(5)
    assert index_by_key(compliance.lane_audit_sample(shuffled_df), "order_id") == sample
    assert (
        index_by_key(compliance.lane_audit_sample(shuffled_df, seed=1), "order_id")
        != sample
    )


def test_bootstrap_intervals_match_brute_force_resampling(spark, data_dir):
    exact = query_with_fact(
        data_dir,
        "SELECT category, list([margin::DOUBLE, sales_amount::DOUBLE] ORDER BY ingest_seq) AS pairs"
        " FROM wide_fact WHERE margin IS NOT NULL GROUP BY ALL",
    )
    exact = index_by_key(exact, "category")
    result = index_by_key(
        margins.run_margin_rate_bootstrap(spark, data_dir), "category"
    )
    assert result.keys() == exact.keys()
    for category, row in result.items():
        pairs = np.array(exact[category]["pairs"])
        sums = np.random.default_rng(0).choice(pairs, (2000, len(pairs))).sum(axis=1)
        rates = sums[:, 0] / sums[:, 1]
        assert row["total_orders"] == len(pairs)
        assert row["margin_rate"] == pytest.approx(
            pairs[:, 0].sum() / pairs[:, 1].sum()
        )
        assert 0.005 <= (rates < row["rate_low"]).mean() <= 0.06
        assert 0.005 <= (rates > row["rate_high"]).mean() <= 0.06


def test_bootstrap_intervals_match_normal_approximation(spark, medium_dir):
    exact = query_with_fact(
        medium_dir,
        "SELECT category, count(*) AS n, any_value(rate) AS rate,"
        " sqrt(sum((margin - rate * sales_amount) ** 2)) / sum(sales_amount) AS error"
        " FROM (SELECT *, sum(margin) OVER kind / sum(sales_amount) OVER kind AS rate"
        " FROM wide_fact WHERE margin IS NOT NULL WINDOW kind AS (PARTITION BY category))"
        " GROUP BY ALL",
    )
    exact = index_by_key(exact, "category")
    result = index_by_key(
        margins.run_margin_rate_bootstrap(spark, medium_dir), "category"
    )
    assert result.keys() == exact.keys()
    for category, row in result.items():
        _, count, rate, std_error = exact[category].values()
        assert (row["total_orders"], row["margin_rate"]) == (count, pytest.approx(rate))
        assert row["rate_low"] == pytest.approx(
            rate - 1.96 * std_error, abs=0.75 * std_error
        )
        assert row["rate_high"] == pytest.approx(
            rate + 1.96 * std_error, abs=0.75 * std_error
        )

    star = read_star(spark, medium_dir)
    shuffled_star = star.with_fact(star.fact.repartition(5))
    assert (
        index_by_key(margins.margin_rate_bootstrap(shuffled_star), "category") == result
    )
