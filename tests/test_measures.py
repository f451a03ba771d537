"""Test measures, time intelligence and KPI reports against hand-calculated expected values."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lanewise.domain import DateRange
from lanewise.functions import measures as m
from lanewise.operators.evaluation import (
    evaluate_measures,
    evaluate_over_time,
    evaluate_subtotals,
)
from lanewise.operators.star import Star
from lanewise.plans.dashboard import kpis, pages
from lanewise.plans.delivery import compliance, incidents, reallocation
from lanewise.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    day,
    index_by_key,
    orders,
    record,
    to_sorted_rows,
)


def test_headline_measures_match_expected_values(star):
    assert len(m.MEASURES) == 21
    assert evaluate_measures(star, m.HEADLINE_MEASURES).first().asDict() == {
        "total_orders": 7,
        "delivered_orders": 5,
        "on_time_orders": 3,
        "late_orders": 2,
        "otdr": 0.6,
        "cancellation_rate": 1 / 7,
        "total_sales": 2400,
        "total_product_cost": 1340,
        "total_shipping_cost": Decimal("105.25"),
        "operating_margin": Decimal("954.75"),
        "margin_rate": 954.75 / 2400,
        "average_ticket": 2400 / 7,
        "avg_delivery_days": 26 / 6,
        "avg_promised_days": 26 / 7,
        "avg_delay_days": 3.5,
    }


def test_time_measures_match_expected_values(star):
    series = evaluate_over_time(star, m.TIME_MEASURES, "month")
    months = {row[0]: row[1:] for row in to_sorted_rows(series)}
    assert len(months) == 36
    assert months[day("2025-01-01")] == (None, 0, 0, 0, None, None)
    assert months[day("2025-02-01")] == (1000, 0.25, 0.5, 0, 1250, 573)
    assert months[day("2025-03-01")] == (None, 0, 0, 1, 1340, Decimal("624.50"))
    assert months[day("2025-04-01")] == (60, -1, 0, 0, 1340, Decimal("624.50"))


def test_period_filters_output_rows_but_not_lookback(star):
    period = DateRange(day("2025-04-01"), day("2025-06-02"))
    measures = [m.sales_sply, m.sales_ytd, pages.otdr_ytd, pages.sales_ytd_yoy]
    result = evaluate_measures(star, measures, period=period, grain="quarter")
    assert to_sorted_rows(result) == [(day("2025-04-01"), 60, 1340, 2 / 3, 280 / 1060)]


def test_time_measures_support_arbitrary_date_ranges(star):
    def evaluate_range(start: str, end: str, by=()) -> list[tuple]:
        measures = [m.total_sales, m.sales_sply, m.sales_ytd]
        return to_sorted_rows(
            evaluate_measures(
                star, measures, by, period=DateRange(day(start), day(end))
            )
        )

    assert evaluate_range("2025-02-01", "2025-02-28") == [(1250, 1000, 1250)]
    assert evaluate_range("2025-02-10", "2025-02-27") == [(500, 200, 1250)]
    assert evaluate_range("2025-02-28", "2025-02-28") == [(None, None, 1250)]
    assert evaluate_range("2024-02-29", "2024-02-29") == [(800, None, 1000)]
    assert evaluate_range("2025-03-01", "2025-04-05", ["segment"]) == [
        ("Retail", None, 60, 750),
        ("Trade", None, None, 500),
        (None, 90, None, 90),
    ]


def test_time_series_includes_empty_periods_for_each_group(spark):
    star = Star.of(orders(spark, [record("A", "2024-03-04")]))
    result = evaluate_over_time(star, [m.total_orders], "year", ["carrier_id"])
    assert to_sorted_rows(result)[-1] == ("K1", day("2026-01-01"), 0)


@pytest.mark.parametrize("grain", ["day", "month", "year"])
def test_date_set_and_window_evaluation_match(star, grain):
    measures = [*m.MEASURES, pages.otdr_ytd] + [pages.sales_ytd_yoy] * (grain != "day")
    date_set_df = evaluate_measures(star, measures, ["segment"], grain=grain)
    assert_same_rows(
        date_set_df, evaluate_over_time(star, measures, grain, ["segment"])
    )


@pytest.fixture(scope="module")
def ledger(spark) -> Star:
    """Return a star with power-of-ten sales, so each digit of a total identifies one order."""
    order_dates = [
        "2025-01-15",
        "2025-02-15",
        "2025-03-10",
        "2025-03-25",
        "2024-03-10",
        "2027-01-05",
    ]
    records = [
        record(date, date, sales_amount=10**n) for n, date in enumerate(order_dates)
    ]
    return Star.of(materialize(orders(spark, records)))


SALES_MEASURES = ["total_sales", "sales_sply", "sales_ytd"]


@pytest.mark.parametrize("grain", [None, "month", "quarter", "year"])
def test_calendar_filters_and_periods_are_consistent_across_grains(ledger, grain):
    march_df = evaluate_measures(
        ledger, SALES_MEASURES, where={"year": 2025, "month": 3}, grain=grain
    )
    assert to_sorted_rows(march_df.select(*SALES_MEASURES)) == [(1_100, 10_000, 1_111)]
    first_half = DateRange(day("2025-03-01"), day("2025-03-15"))
    first_half_df = evaluate_measures(
        ledger, SALES_MEASURES, period=first_half, grain=grain
    )
    assert to_sorted_rows(first_half_df.select(*SALES_MEASURES)) == [(100, 10_000, 111)]


def test_all_measures_can_be_grouped_by_calendar_columns(ledger):
    measures = {**m.MEASURES, "largest": F.max("sales_amount")}
    yearly_df = evaluate_measures(ledger, measures, ["year"])
    assert to_sorted_rows(yearly_df.select("year", *SALES_MEASURES, "largest")) == [
        (2024, 10_000, None, 10_000, 10_000),
        (2025, 1_111, 10_000, 1_111, 1_000),
        (2026, None, 1_111, None, None),
        (None, 100_000, None, None, 100_000),
    ]
    where = {"year": 2025, "quarter": 1}
    monthly_df = evaluate_measures(
        ledger, ["sales_ytd"], ["year", "month"], where, grain="year"
    )
    assert to_sorted_rows(monthly_df.select("month", "sales_ytd")) == [
        (1, 1),
        (2, 11),
        (3, 1_111),
    ]
    assert to_sorted_rows(
        evaluate_measures(ledger, SALES_MEASURES, where={"year": 1999})
    ) == [(None,) * 3]


def test_orders_outside_calendar_range_are_retained(ledger):
    january = DateRange(day("2027-01-01"), day("2027-01-31"))
    out_of_range_df = evaluate_measures(
        ledger, SALES_MEASURES, period=january, grain="month"
    )
    assert to_sorted_rows(out_of_range_df) == [(None, 100_000, None, None)]
    extended_star = ledger.with_span(DateRange(ledger.span.first, january.last))
    in_range_df = evaluate_measures(
        extended_star, SALES_MEASURES, period=january, grain="month"
    )
    assert to_sorted_rows(in_range_df) == [(january.first, 100_000, None, 100_000)]


def test_leap_day_maps_to_february_28_of_prior_year(spark):
    order_dates = ["2023-02-28", "2023-03-01", "2024-02-28", "2024-02-29", "2024-03-01"]
    records = [
        record(date, date, sales_amount=n) for n, date in enumerate(order_dates, 1)
    ]
    star = Star.of(
        orders(spark, records), DateRange(day("2023-01-01"), day("2025-12-31"))
    )
    result = evaluate_over_time(star, [m.sales_sply], "day", ["carrier_id"]).dropna()
    assert [(str(date), sales) for _, date, sales in to_sorted_rows(result)] == [
        ("2024-02-28", 1),
        ("2024-02-29", 1),
        ("2024-03-01", 2),
        ("2025-02-28", 3),
        ("2025-03-01", 5),
    ]


def test_calendar_filter_preserves_prior_year_values(star):
    where = {"year": 2025, "month_name": "February"}
    result = evaluate_measures(
        star, [m.total_sales, m.sales_sply], where=where, grain="month"
    )
    assert to_sorted_rows(result) == [(day("2025-02-01"), 1250, 1000)]


def test_filters_grouping_and_custom_aggregates(star):
    measures = {"orders": "total_orders", "buyers": F.count_distinct("customer_id")}
    where = {
        "segment": ["Retail", None],
        "year": 2025,
        "sales_amount": lambda amount: amount < 400,
    }
    result = evaluate_measures(star, measures, ["carrier_name"], where)
    assert to_sorted_rows(result) == [("Carrier 2", 1, 1), (None, 1, 1)]
    yearly_df = evaluate_over_time(star, measures, "year").drop("period_start")
    assert to_sorted_rows(yearly_df) == [(0, None), (3, 2), (4, 3)]


def test_measures_work_as_group_by_aggregates_and_filter_within_group(star):
    result = star.fact.groupBy("status").agg(m.delivered_orders(), m.otdr())
    assert to_sorted_rows(result) == [
        ("Cancelado", 0, 0),
        ("Desconocido", 0, 0),
        ("Entregado", 5, 0.6),
    ]


def test_subtotals_are_recomputed_and_distinguish_null_group_from_total(star):
    assert to_sorted_rows(evaluate_subtotals(star, [m.otdr], ["segment"])) == [
        (0, "Retail", 0.5),
        (0, "Trade", 0.5),
        (0, None, 1.0),
        (1, None, 0.6),
    ]


def test_invalid_requests_raise_descriptive_errors(star):
    with pytest.raises(ValueError, match="no plain aggregate"):
        evaluate_subtotals(star, ["sales_ytd"], ["segment"])
    with pytest.raises(ValueError, match="give evaluate_measures a grain"):
        evaluate_over_time(star, ["sales_sply"], "month", ["year"])
    with pytest.raises(ValueError, match="Unknown measure profit"):
        evaluate_measures(star, ["profit"])


def test_scorecard_and_bottleneck_views_return_expected_rows(spark, star):
    kpis.register_views(star)
    assert to_sorted_rows(spark.sql("SELECT * FROM carrier_scorecard")) == [
        ("Carrier 1", 3, 2, 2, 1, 100.0, 4.33, 3.0, Decimal("549.50")),
        ("Carrier 2", 2, 2, 1, 1, 50.0, 4.5, 4.0, 373),
        ("Carrier 3", 1, 0, 0, 0, None, None, 5.0, Decimal("-19.25")),
    ]
    ranked_regions = spark.sql(
        "SELECT position, late_rate_pct FROM regional_bottlenecks"
    ).collect()
    assert ranked_regions == [(1, 50.0), (2, 33.33), (3, 0.0)]


@pytest.mark.parametrize("missing, prior", [(None, 13), (20, 12)])
def test_missing_month_shifts_row_lag_but_not_calendar_lookback(spark, missing, prior):
    records = [
        record(
            f"O{n}", f"{2024 + (n - 1) // 12}-{(n - 1) % 12 + 1:02}-15", sales_amount=n
        )
        for n in range(1, 26)
        if n != missing
    ]
    fact = orders(spark, records)
    assert kpis.monthly_yoy_lag(fact).first().prior_year_sales == prior
    months = index_by_key(
        evaluate_over_time(Star.of(fact), [m.sales_sply], "month"), "period_start"
    )
    assert months[day("2026-01-01")]["sales_sply"] == 13


def test_delay_of_exactly_two_days_is_not_penalized(star):
    assert to_sorted_rows(compliance.penalty_candidates(star)) == [
        ("K1", "Carrier 1", 1, 800, Decimal("20.50"), 5)
    ]


def test_rate_equal_to_sla_target_is_not_a_breach(spark, star):
    fact = orders(spark, [record(f"O{n}", took=9 if n < 7 else 3) for n in range(70)])
    assert compliance.sla_target_gap(star.with_fact(fact)).first().breach is False
    assert compliance.sla_breach_streaks(fact).collect() == []


@pytest.mark.parametrize("late, alarm", [(19, False), (20, True)])
def test_alarm_triggers_only_above_control_limit(spark, late, alarm):
    baseline = [record(f"A{n}", "2025-03-01", 9 if n < 1 else 3) for n in range(10)]
    current = [record(f"B{n}", "2025-03-29", 9 if n < late else 3) for n in range(100)]
    chart = index_by_key(
        incidents.late_order_control_chart(orders(spark, baseline + current)),
        "order_date",
    )
    assert chart[day("2025-03-29")]["alarm"] is alarm


def test_reallocation_impact_for_single_carrier_pair(spark):
    slow_records = [record(f"S{n}", took=9, carrier_id="Slow") for n in range(5)]
    fast_records = [record(f"F{n}", carrier_id="Fast") for n in range(5)]
    impact_df = reallocation.reallocation_impact(
        orders(spark, slow_records + fast_records), "North", "Slow", "Fast"
    )
    assert to_sorted_rows(impact_df) == [("North", "Slow", "Fast", 0, 1, 1, 0.5, 0.6)]
