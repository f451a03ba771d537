"""Test reports on small inputs against results calculated by hand from their definitions.

Unless a case says otherwise, an order is placed on Monday 2025-03-03 by customer C1 for product P1,
sells for 100 at a margin of 30, and reaches North on time with carrier K1 in three days.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest

from lanewise import catalog
from lanewise.domain import LATE, ON_TIME
from tests.support import (
    day,
    add_sequence_numbers,
    record,
    to_sorted_rows,
    write_inputs,
)

MASTER_TABLES = {
    "customer_master": [("C1", "Retail", "North", 1)],
    "product_master": [("P1", "Home", "Lamps", 1, 1), ("P2", "Home", None, 1, 1)],
    "carrier_master": [("K1", "Swift", 3)],
}


def order(ordered: str = "2025-03-03", took: int | None = 3, **values) -> dict:
    return record(None, ordered, took) | values


@pytest.fixture
def check(spark, tmp_path):
    """Run a job on orders with IDs O1, O2, etc. and compare its output, ignoring row order."""

    def normalize(value):
        if isinstance(value, (int, float, Decimal)):
            return round(float(value), 9) + 0.0
        return str(value) if isinstance(value, date) else value

    def run(
        job: str,
        orders: list[dict],
        expected: list[tuple],
        predicate: str = "true",
        **tables,
    ):
        records = add_sequence_numbers(
            values | {"order_id": f"O{n}"} for n, values in enumerate(orders, 1)
        )
        data_dir = write_inputs(
            tmp_path, staging_shipments=records, **MASTER_TABLES | tables
        )
        actual = to_sorted_rows(
            catalog.jobs()[job].run(spark, data_dir).where(predicate)
        )
        actual, expected = (
            [tuple(map(normalize, row)) for row in rows] for rows in (actual, expected)
        )
        assert sorted(actual, key=str) == sorted(expected, key=str)

    return run


def test_delay_share_by_region(check):
    orders = [
        order(),
        order(took=4),
        order(promised_date=None),
        order(took=9, dest_region=None),
    ]
    orders += [order(took=9, dest_region="South", status="Devuelto")]
    expected = [
        ("North", 3, 2, 2 / 3, 3 / 4),
        (None, 1, 1, 1 / 3, 1 / 4),
        ("South", 0, 0, 0, 0),
    ]
    check("delay_share_by_region", orders, expected)


def test_category_margin_rollup(check):
    orders = [
        order(),
        order(shipping_cost=None),
        order(product_id="P2", shipping_cost=25),
    ]
    orders += [order(product_id="?", shipping_cost=None)]
    expected = [
        ("subcategory", "Home", "Lamps", 2, 200, 10, 30, 0.15),
        ("subcategory", "Home", None, 1, 100, 25, 15, 0.15),
        ("subcategory", None, None, 1, 100, None, None, 0),
        ("category", "Home", None, 3, 300, 17.5, 45, 0.15),
        ("category", None, None, 1, 100, None, None, 0),
        ("total", None, None, 4, 400, 17.5, 45, 0.1125),
    ]
    check("category_margin_rollup", orders, expected)


def test_staging_csv_load(check):
    valid = r'A,"",P\, k ,"a,""b""",-1.5,,007,soon,,,x'
    lines = [
        valid,
        valid,
        "",
        valid.replace("007", "1.234"),
        valid + ",",
        valid.replace("soon", 's"n'),
    ]
    parsed = ("A", None, "P\\", " k ", 'a,"b"', -1.5, None, 7, "soon", None, None, "x")
    expected = [(2, True, *parsed), *[(n, False, *[None] * 12) for n in (4, 5, 6)]]
    rows = [(n, "a.csv", n, line) for n, line in enumerate(lines, 1)]
    check("staging_csv_load", [], expected, staging_csv_lines=rows)


def test_staging_column_profile(check):
    orders = [order(), order(), order(order_date="2025-02-29"), order(order_date="")]
    expected = [("staging_shipments", "order_date", 5, 1, 3, 2, 2)]
    expected += [("staging_batch", "order_date", 0, 0, 0, 0, 0)]
    predicate = "column_name = 'order_date'"
    check(
        "staging_column_profile", [*orders, order(order_date=None)], expected, predicate
    )


def test_fact_rule_checks(check):
    orders = [
        order("2026-12-31", 0),
        order("2027-01-01", -1, carrier_id=None, status="Cancelado"),
    ]
    orders += [
        order(delivered_date=None, carrier_id="k1", product_cost=None, sales_amount=5)
    ]
    failures = {
        "unknown_carrier": (2, 105),
        "missing_cost": (1, 5),
        "delivered_without_date": (1, 5),
    }
    for rule in ("outside_calendar", "delivered_before_order", "cancelled_with_date"):
        failures[rule] = (1, 100)
    expected = [(rule, 3, *metrics) for rule, metrics in failures.items()]
    check("fact_rule_checks", orders, expected, "failed_orders > 0")


def test_late_arrivals_by_month(check):
    orders = [order(received_at=datetime(2025, 3, 31, 23, 59))] * 99
    orders += [order(received_at=datetime(2025, 4, 1)), order("2025-05-01")]
    expected = [
        ("2025-03-01", 100, 10_000, 1, 100, 0),
        ("2025-05-01", 1, 100, 0, 0, -25),
    ]
    check("late_arrivals_by_month", orders, expected)


def test_double_order_chains(check):
    dates = ["2025-03-04", "2025-03-03", "2025-03-03", "2025-03-05", "2025-03-07"]
    orders = [
        *map(order, dates),
        order(sales_amount=99),
        *[order(customer_id=None)] * 2,
    ]
    positions = enumerate([2, 3, 1, 4], 1)
    expected = [
        (f"O{n}", "C1", "P1", dates[n - 1], 100, "O2", pos, 4) for pos, n in positions
    ]
    check("double_order_chains", orders, expected)


CUSTOMER_UPDATE_ROWS = [
    (1, "C1", "Retail", "North", 9, day("2025-01-01")),
    (3, "C1", "Trade", "North", 9, day("2025-03-03")),
    (2, "C1", "Other", "North", 9, day("2025-03-03")),
    *[(4, "C1", None, "North", 9, day("2025-03-05"))] * 2,
]


def test_customer_dim_history(check):
    expected = [
        ("C1", 1, "Retail", "North", None, "2025-03-03"),
        ("C1", 2, "Trade", "North", "2025-03-03", "2025-03-05"),
        ("C1", 3, None, "North", "2025-03-05", None),
    ]
    check("customer_dim_history", [], expected, customer_updates=CUSTOMER_UPDATE_ROWS)


def test_sales_use_segment_as_of_order_date(check):
    orders = [order("2025-03-02"), order(), order("2025-03-05"), order(customer_id="?")]
    expected = [(segment, "2025-03-01", 1, 100, 30) for segment in ("Retail", "Trade")]
    expected += [(None, "2025-03-01", 2, 200, 60)]
    check(
        "segment_sales_as_of", orders, expected, customer_updates=CUSTOMER_UPDATE_ROWS
    )


def test_open_backlog_daily(check):
    orders = [order("2023-12-30", 5), order("2024-01-02", 1), order(took=0)]
    expected = [("K1", "2024-01-01", 1, 0, 100), ("K1", "2024-01-02", 2, 0, 200)]
    expected += [("K1", "2024-01-03", 1, 1, 100)]
    check(
        "open_backlog_daily",
        [*orders, order(status="Cancelado")],
        expected,
        "open_orders > 0",
    )


def test_overdue_order_queue(check):
    orders = [order("2026-06-26", took) for took in (None, 5, 4)] + [
        order("2026-06-27", None)
    ]
    orders += [order("2026-06-26", None, sales_amount=101, status=None)]
    queue = enumerate([("O5", 101), ("O1", 100), ("O2", 100)], 1)
    expected = [
        (order_id, "K1", "C1", "Retail", "2026-06-29", amount, 1, n)
        for n, (order_id, amount) in queue
    ]
    check("overdue_order_queue", orders, expected)


def test_carrier_30_day_average(check):
    orders = [order("2025-03-01", 9), order("2025-03-30", 1), order("2025-03-31", None)]
    expected = [
        ("2025-03-01", 1, 9, 0),
        ("2025-03-30", 2, 5, 0.5),
        ("2025-03-31", 2, 1, 1),
    ]
    check("carrier_30_day_average", orders, [("K1", *row) for row in expected])


def test_carrier_rank_by_region(check):
    orders = [order(), order(carrier_id="K2"), order(took=9, carrier_id="K3")]
    orders += [
        order("2025-04-01", carrier_id="K3"),
        order("2025-07-01", 9),
        order(carrier_id=None),
    ]
    expected = [
        ("2025-01-01", carrier_id, 1, 1, 1, 1, None) for carrier_id in ("K1", "K2")
    ]
    expected += [
        ("2025-01-01", "K3", 1, 0, 3, 1, None),
        ("2025-04-01", "K3", 1, 1, 1, 1, 3),
    ]
    expected += [("2025-07-01", "K1", 1, 0, 1, 0, None)]
    check("carrier_rank_by_region", orders, [("North", *row) for row in expected])


def test_carrier_mix_adjusted_otdr(check):
    orders = [
        order(),
        order(took=9, carrier_id="K2"),
        order(carrier_id="K2", dest_region=None),
    ]
    orders += [order("2025-04-01", 9, carrier_id=None)]
    expected = [
        ("K1", 1, 1, 0.5, 2),
        ("K2", 2, 0.5, 0.75, 2 / 3),
        (None, 1, 0, 0, None),
    ]
    check("carrier_mix_adjusted_otdr", orders, expected)


def test_otdr_change_decomposition(check):
    orders = [
        order("2024-12-31"),
        order("2024-01-01", 9),
        order(),
        order("2026-01-01", 9),
    ]
    expected = [("North", "K1", 1, 0.5, 0.5, 1, 0.375, -0.375)]
    expected += [(None, "K1", 0, 0.5, 0, 1, 0.25, 0.25)]
    check("otdr_change_decomposition", [*orders, order(dest_region=None)], expected)


def test_delay_hotspot_search(check):
    null_dims = {"dest_region": None, "product_id": None, "customer_id": None}
    orders = [order(took=9, **null_dims), order(carrier_id=None, **null_dims)]
    expected = [(1, "K1", None, None, None, None, 1, 1, 0.5)]
    expected += [(2, "K1", None, None, None, 1, 1, 1, 0.5)]
    check(
        "delay_hotspot_search",
        orders,
        [*expected, (3, None, None, None, None, 1, 2, 1, 0)],
    )


def test_lead_time_percentiles(check):
    orders = [order(took=took) for took in range(-1, 9)] + [
        order(took=50, status="Devuelto")
    ]
    check("lead_time_percentiles", orders, [("North", "K1", 10, 3, 7, 8, 8)])


def test_delivery_survival_curve(check):
    orders = [order(took=took) for took in (-1, 1, 2, None)] + [order("2026-06-29", 5)]
    check(
        "delivery_survival_curve",
        orders,
        [("K1", 1, 4, 1, 0.75), ("K1", 2, 2, 1, 0.375)],
    )


def test_customer_sales_ranking(check):
    orders = [order(), order("2025-04-01", 9), order(customer_id=None)]
    orders += [order(took=None, customer_id="B", sales_amount=200, product_cost=None)]
    expected = [("B", 1, 1, 200, None, "2025-03-03", 0, 0.5)]
    expected += [("C1", 2, 2, 200, 60, "2025-04-01", 0.5, 1)]
    check("customer_sales_ranking", orders, expected)


def test_customer_cohort_retention(check):
    orders = [
        *map(order, ["2024-12-31", "2025-01-01", "2025-01-31"]),
        order(customer_id=None),
    ]
    expected = [("2024-12-01", 0, 2, 2, 1, 200), ("2024-12-01", 1, 2, 1, 0.5, 200)]
    check(
        "customer_cohort_retention",
        [*orders, order("2024-12-01", customer_id="B")],
        expected,
    )


def test_repurchase_after_delay(check):
    orders = [order(took=9), order(), order("2026-04-02", customer_id="D")]
    for customer, repurchase_date in (("A", "2026-06-30"), ("B", "2026-07-01")):
        orders += [
            order("2026-04-01", customer_id=customer),
            order(repurchase_date, customer_id=customer),
        ]
    expected = [("Retail", LATE, 1, 1, 1, 0), (None, ON_TIME, 2, 1, 0.5, 90)]
    check("repurchase_after_delay", orders, expected)


def test_worst_loss_orders(check):
    orders = [order(product_cost=100)] * 10 + [
        order(product_cost=101),
        order(product_cost=90),
    ]
    expected = [(1, "O11", "P1", 100, 10, -11, False)]
    expected += [(n + 1, f"O{n}", "P1", 100, 10, -10, True) for n in range(1, 10)]
    check(
        "worst_loss_orders", orders, [("Home", "2025-03-01", *row) for row in expected]
    )


def test_freight_outliers(check):
    orders = [order(shipping_cost=cost) for cost in (0, 1, 2, 10, 20, 30, "30.01")]
    check("freight_outliers", orders, [("O7", "K1", 30.01, 6, 10, 20.01)])


def test_stream_lane_sla_alerts(check):
    orders = [order()] * 9 + [order(took=9)]
    expected = [("2025-03-05", 9, 9, 1, False), ("2025-03-06", 10, 9, 0.9, False)]
    expected += [("2025-03-07", 1, 0, 0, True)]
    predicate = "window_start BETWEEN '2025-03-05' AND '2025-03-07'"
    check(
        "stream_lane_sla_alerts",
        orders,
        [(d, "North", "K1", *r) for d, *r in expected],
        predicate,
    )


def test_label_variants(check):
    regions = ["València", "València", "València", " VALENCIA", "Valence"]
    expected = [
        ("dest_region", variant, "València", 1, 100) for variant in regions[2:4]
    ]
    check("label_variants", [order(dest_region=region) for region in regions], expected)


def test_margin_bridge(check):
    orders = [order("2024-05-01")]
    orders += [order(sales_amount=110, shipping_cost=13, product_cost=61)] * 2
    check("margin_bridge", orders, [("Home", "Lamps", 1, 2, 30, 72, 30, 20, -2, -6)])


def test_measures_by_channel_carrier(check):
    line = "O1,C1,P1,K1,Sur,50,5,20,2025-03-03,2025-03-04,2025-03-07,Entregado"
    expected = [
        ("main", "Swift", 1, 1, 1, 0, 1, 0, 100, 60, 10, 30, 0.3, 100, 3, 3, None),
        ("csv", "Swift", 1, 1, 0, 1, 0, 0, 50, 20, 5, 25, 0.5, 50, 4, 1, 3),
    ]
    lines = [(n, "a.csv", n, line) for n in (2, 3)]
    check("measures_by_channel_carrier", [order()], expected, staging_csv_lines=lines)


def ticket(ticket_id: int, order_id: str | None, cost: int | None) -> tuple:
    return ticket_id, order_id, datetime(2025, 3, 5, 23, 59), "mail", "delay", cost


def test_late_delivery_cost(check):
    orders = [order(took=9), order(took=9), order(), order(took=9, carrier_id=None)]
    tickets = [*[ticket(1, "O1", 4)] * 2, ticket(2, "O1", None)]
    tickets += [ticket(3, "O3", 1), ticket(4, "?", 9)]
    charges = [
        (1, "O1", "K9", None, 20),
        (2, "O1", None, None, -6),
        (3, None, None, None, 50),
    ]
    expected = [("North", "K1", 2, 2, 2, 4, 14, 18, 9, 1)]
    expected += [("North", None, 1, 0, 0, 0, 0, 0, 0, None)]
    check(
        "late_delivery_cost",
        orders,
        expected,
        support_tickets=tickets,
        redispatches=charges,
    )


def test_stream_ticket_matching(check):
    tickets = [
        ticket(1, "O1", 4),
        ticket(1, "O1", 4),
        ticket(2, "o1", 5),
        ticket(3, None, None),
    ]
    expected = [
        (1, "O1", 4, True, "K1", "North", LATE, -1),
        (2, "o1", 5, False, *[None] * 4),
    ]
    expected += [(3, None, None, False, *[None] * 4)]
    check("stream_ticket_matching", [order(took=9)], expected, support_tickets=tickets)


def test_penalty_settlement(check):
    terms = [
        (2, "K1", day("2025-03-04"), day("2025-04-01"), 3, None, None),
        (1, "K1", day("2025-03-01"), None, 2, 7, "0.1001"),
    ]
    # Cases: no penalty, 3 days at 2/day, capped at 7, 4 days at 3/day, placed before any terms.
    march_orders = [order(took=5), order(took=6), order(took=9)]
    march_orders += [order("2025-03-04", 7), order("2025-02-28", 9)]
    orders = [*march_orders, order("2025-04-01", 6), order(took=9, carrier_id=None)]
    expected = [
        ("K1", "2025-03-01", 4, 1, 25, 5.01, 5.01),
        ("K1", "2025-04-01", 1, 0, 9, None, 9),
    ]
    expected += [(None, "2025-03-01", 1, 1, 0, None, 0)]
    check("penalty_settlement", orders, expected, carrier_penalty_terms=terms)


def test_margin_quantiles_preserve_decimal_precision(spark, tmp_path):
    records = add_sequence_numbers([record("A", sales_amount="1234567890123456.78")])
    data_dir = write_inputs(tmp_path, staging_shipments=records)
    [row] = catalog.jobs()["approx_margin_quantiles"].run(spark, data_dir).collect()
    assert row[3:] == (Decimal("1234567890123386.78"),) * 3


def test_freight_imputation_is_accurate_to_the_cent(check):
    orders = [order(shipping_cost="123.45"), order(shipping_cost=None)]
    check(
        "freight_cost_imputation",
        orders,
        [("O2", None, 123.45, -83.45)],
        "order_id = 'O2'",
    )
