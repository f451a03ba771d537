"""Small input tables of edge-case rows. All data, including the corrupted text, is synthetic.

The data is skewed: one order ID, one customer, one carrier and one date each account for about
a third of the records.
"""

import random
from datetime import date, datetime, time, timedelta

# The last two keys sort in opposite orders by code point and by UTF-16 code unit.
_EDGE_CASE_KEYS = [None, "", " ", "～", "\U0001f69a"]
_BAD_DATES = [
    *(
        None,
        "",
        "pending",
        "2025-02-29",
        "2024-13-01",
        "0000-01-01",
        "2024-1-5",
        "28-11-2024",
    ),
    *(
        " 2024-01-05",
        "2024-01-05 ",
        "2024-01-05\n",
        "2024-01-05T10:00",
        "20240105",
        "２０２４-01-05",
    ),
]
_BOUNDARY_DATES = [
    *(
        "1999-12-31",
        "2023-10-09",
        "2023-12-31",
        "2024-01-01",
        "2024-02-28",
        "2024-02-29",
    ),
    *(
        "2024-03-01",
        "2024-12-30",
        "2025-02-28",
        "2025-03-01",
        "2025-12-31",
        "2026-01-01",
    ),
    *(
        "2026-04-01",
        "2026-04-02",
        "2026-06-29",
        "2026-06-30",
        "2026-07-01",
        "2027-01-01",
    ),
]
_SKEWED_DATE = date(2025, 5, 14)
_REGIONS = ["North", "South", "Bahía"]
_SPECIAL_CHARS_TEXT = 'gate "4-B", \\ left\nring twice\\'
_EDGE_CASE_REGIONS = [
    *_EDGE_CASE_KEYS,
    "Bahi\u0301a",
    "north ",
    _SPECIAL_CHARS_TEXT,
    "#1",
    "null",
]
_STATUSES = [
    None,
    "",
    "Cancelado",
    "Cancelado",
    "En Ruta",
    "Devuelto",
    "entregado",
    "Entregado ",
]
_SEGMENTS = ["Particular", "Particular", "Gran Cuenta", None, ""]


def generate_edge_case_tables(seed: int = 7, n_records: int = 2400) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    customer_ids = [f"C{number}" for number in range(60)] + ["", "～"]
    tenures = [None, 1, 2, 5]
    return {
        "staging_shipments": _generate_records(
            rng, "ingest_seq", n_records, range(n_records)
        ),
        "staging_batch": _generate_records(
            rng, "batch_seq", n_records // 6, range(n_records // 2, n_records * 2)
        ),
        "staging_csv_lines": _generate_csv_lines(),
        "customer_master": [
            (
                customer_id,
                rng.choice(_SEGMENTS),
                rng.choice([*_REGIONS, None]),
                rng.choice(tenures),
            )
            for customer_id in customer_ids
        ],
        "customer_updates": _generate_customer_updates(rng),
        "product_master": [
            ("P0", "Jardín", "Riego", 20, 10),
            ("P1", "Jardín", None, None, None),
            ("P2", "Música", "Accesorios", 0, 0),
            ("P3", "Taller", "Accesorios", "99.99", "-1.00"),
            ("P4", None, "Riego", 5, 4),
            ("", "", "", 1, 1),
        ],
        "carrier_master": [
            ("K0", "Swift", 3),
            ("K1", "Swift", 5),
            ("K2", 'The "Slow", Ltd.', None),
            ("K3", None, 4),
            ("", "", 0),
            ("Idle", "Idle", 2),
        ],
        "support_tickets": _generate_tickets(rng, n_records),
        "redispatches": [
            (
                number,
                _random_order_id(rng, n_records),
                "K1",
                None,
                rng.choice([None, "-4.50", 12]),
            )
            for number in range(n_records // 6)
        ],
        "carrier_penalty_terms": [
            (5, "K0", _SKEWED_DATE, _SKEWED_DATE, "9.99", None, None),
            (1, "K0", date(2024, 2, 29), date(2025, 12, 31), "1.25", 20, "0.0333"),
            (3, "K0", date(2025, 3, 1), date(2025, 5, 1), 0, 0, 0),
            (2, "K1", date(2024, 1, 1), None, 2, None, "0.5000"),
            (4, "Unknown", date(2024, 1, 1), None, 1, 1, 1),
        ],
    }


def _generate_records(
    rng: random.Random, sequence_col: str, n_records: int, order_numbers: range
) -> list[dict]:
    def random_key(
        prefix: str, numbers: range, edge_case_rate: float = 0.06
    ) -> str | None:
        if rng.random() < edge_case_rate:
            return rng.choice(_EDGE_CASE_KEYS)
        return f"{prefix}{0 if rng.random() < 1 / 3 else rng.choice(numbers)}"

    def format_or_corrupt_date(day: date, invalid_rate: float) -> str | None:
        return (
            rng.choice(_BAD_DATES) if rng.random() < invalid_rate else day.isoformat()
        )

    rows = []
    for sequence in rng.sample(range(-n_records, 50 * n_records), n_records):
        if rows and rng.random() < 0.04:
            rows.append(rng.choice(rows) | {sequence_col: sequence})
            continue
        order_date = rng.choice(
            [
                *[_SKEWED_DATE] * 3,
                *[_SKEWED_DATE + timedelta(days=rng.randrange(-8, 9))] * 2,
                *[date(2024, 1, 1) + timedelta(days=rng.randrange(912))] * 3,
                date.fromisoformat(rng.choice(_BOUNDARY_DATES)),
            ]
        )
        delivery_days = rng.choice([-2, 0, 1, 2, 3, 3, 4, 5, 6, 7, 9, 40, 400])
        rows.append(
            {
                sequence_col: sequence,
                "order_id": random_key("O", order_numbers, 0.02),
                "customer_id": random_key("C", range(80)),
                "product_id": random_key("P", range(6)),
                "carrier_id": random_key("K", range(5)),
                "dest_region": rng.choice(
                    _EDGE_CASE_REGIONS if rng.random() < 0.1 else _REGIONS
                ),
                "sales_amount": rng.choice(
                    [None, 0, -5, "0.01", *[40, "41.00", "199.99"] * 6]
                ),
                "shipping_cost": rng.choice(
                    [None, 0, "-1.50", 150, 15, *[5, "5.01", "7.25"] * 3]
                ),
                "product_cost": rng.choice([None, 0, 12, 12, "33.33", 40, 250]),
                "order_date": format_or_corrupt_date(order_date, 0.08),
                "promised_date": format_or_corrupt_date(
                    order_date + timedelta(days=rng.choice([-3, 0, 3, 3, 5])), 0.08
                ),
                "delivered_date": format_or_corrupt_date(
                    order_date + timedelta(days=delivery_days), 0.15
                ),
                "status": rng.choice(_STATUSES) if rng.random() < 0.25 else "Entregado",
                "received_at": datetime.combine(order_date, time.max)
                + timedelta(
                    days=rng.choice([-1, 3, 3, 3, 45]), microseconds=rng.choice([0, 1])
                ),
            }
        )
    return rows


def _generate_customer_updates(rng: random.Random) -> list[tuple]:
    update_dates = [
        _SKEWED_DATE,
        _SKEWED_DATE + timedelta(days=1),
        *map(date.fromisoformat, _BOUNDARY_DATES),
    ]
    updates = [
        (
            sequence,
            rng.choice(
                ["C0", f"C{rng.randrange(30, 90)}", f"C{rng.randrange(30, 90)}"]
            ),
            rng.choice(_SEGMENTS),
            rng.choice(["North", None]),
            rng.choice([None, 1, 2]),
            rng.choice(update_dates),
        )
        for sequence in rng.sample(range(-50, 1000), 150)
    ]
    return updates + rng.choices(updates, k=30)


def _random_order_id(rng: random.Random, n_records: int) -> str | None:
    return rng.choice(
        [
            "O0",
            "OV-0",
            rng.choice(_EDGE_CASE_KEYS),
            *[f"O{rng.randrange(n_records)}"] * 5,
        ]
    )


def _generate_tickets(rng: random.Random, n_records: int) -> list[tuple]:
    opened_timestamps = [
        datetime.combine(_SKEWED_DATE, time.max),
        datetime(2024, 2, 29),
    ]
    costs = [None, 0, "3.33"]
    tickets = [
        (
            n,
            _random_order_id(rng, n_records),
            rng.choice(opened_timestamps),
            "",
            "",
            rng.choice(costs),
        )
        for n in range(n_records // 3)
    ]
    return tickets + rng.choices(tickets, k=60)


def _generate_csv_lines() -> list[tuple]:
    valid_line = "O1,C1,P1,K1,North,100.5,10,-60.25,2025-03-03,soon,,Entregado"
    amounts = [
        "",
        '""',
        '"7.5"',
        "007",
        "9999999999999999.99",
        "99999999999999999",
        "$41.4",
    ]
    amounts += [
        '"5,50"',
        "s/d",
        "1.234",
        "1.",
        ".5",
        "+1",
        "1e2",
        " 1",
        "-",
        "NaN",
        "٣",
    ]
    regions = ['"a,b"', '"say ""hi"""', '""', '""""', " padded ", "back\\", '"back\\"']
    regions += ["ñ\U0001f69a"]
    regions += [
        '5" nail',
        '"open',
        '"a"b',
        ' "a"',
        '"a" ',
        '"a\\"b"',
        '"' + 'x,""' * 5000 + '"',
    ]
    lines = [
        "\ufeffheader",
        valid_line,
        valid_line,
        "",
        " ",
        valid_line + ",",
        valid_line.rpartition(",")[0],
        "," * 11,
    ]
    lines += [valid_line.replace(",", ";"), valid_line + "\r", "#" + valid_line]
    lines += [",".join(f'"{field}"' for field in valid_line.split(","))]
    lines += [valid_line.replace("100.5", amount) for amount in amounts]
    lines += [valid_line.replace("North", region) for region in regions]
    rows = [
        (3 * line_number, "first.csv", line_number, line)
        for line_number, line in enumerate(lines, 1)
    ]
    return [*rows, (-1, "second.csv", 1, valid_line), (-2, "second.csv", 2, valid_line)]
