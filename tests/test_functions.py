"""Test column expressions on edge-case values."""

import math
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from lanewise.functions.arithmetic import ratio, ratio_or_zero, rounded_ratio
from lanewise.functions.dates import parse_date, period_start
from lanewise.sources import schemas
from tests.support import day, make_dataframe, to_sorted_rows


def reference_rounded_ratio(numerator, denominator) -> float | None:
    if numerator is None or not denominator:
        return None
    quotient = Fraction(numerator) / Fraction(denominator)
    hundredths = math.floor(abs(quotient) * 100 + Fraction(1, 2))
    return (hundredths if quotient > 0 else -hundredths) / 100


def test_rounded_ratio_is_exact_for_integers(spark):
    pairs = [
        (n, d)
        for n in [None, *range(-210, 211)]
        for d in [None, -40, -3, *range(41), 200]
    ]
    df = make_dataframe(
        spark, pairs, schemas.build_schema(n=schemas.LONG, d=schemas.LONG)
    )
    for n, d, rounded in to_sorted_rows(
        df.withColumn("rounded", rounded_ratio("n", "d"))
    ):
        assert rounded == reference_rounded_ratio(n, d)


def test_rounded_ratio_is_exact_near_ties_for_large_decimals(spark):
    tie = Decimal("1025000000000000000.00")
    pairs = [
        (sign * (tie - delta), 10**18)
        for sign in (1, -1)
        for delta in (0, Decimal("0.01"))
    ]
    df = make_dataframe(
        spark, pairs, schemas.build_schema(n=DecimalType(38, 2), d=DecimalType(38, 2))
    )
    assert to_sorted_rows(df.select(rounded_ratio("n", "d"))) == [
        (-1.03,),
        (-1.02,),
        (1.02,),
        (1.03,),
    ]


def test_ratios_handle_nulls_and_division_by_zero(spark):
    schema = schemas.build_schema(n=schemas.INT, d=schemas.INT)
    df = make_dataframe(spark, [(1, 4), (1, 0), (1, None), (None, 2)], schema)
    result = df.select(ratio("n", "d"), ratio_or_zero("n", "d")).collect()
    assert result == [(0.25, 0.25), (None, 0), (None, 0), (None, 0)]


def test_only_exact_iso_dates_are_parsed(spark):
    # The invalid dates are synthetic test data.
    invalid = [
        "2025-02-29",
        "2024-2-29",
        "2024-02-29 ",
        "2024-02-29\n",
        "2024-02-29T00:00",
        "2024",
    ]
    invalid += ["", None, "29/02/2024", "0000-01-01", "+2024-02-29", "12024-02-29"]
    df = make_dataframe(
        spark,
        [(t,) for t in ["2024-02-29", *invalid]],
        schemas.build_schema(t=schemas.TEXT),
    )
    parsed = [row[0] for row in df.select(parse_date("t")).collect()]
    assert parsed == [day("2024-02-29")] + [None] * len(invalid)


def test_strict_parsing_rejects_invalid_dates_but_allows_null(spark):
    def parse_strict(text):
        return (
            spark.range(1)
            .select(parse_date(F.lit(text).cast("string"), strict=True))
            .first()[0]
        )

    assert (parse_strict("2024-02-29"), parse_strict(None)) == (day("2024-02-29"), None)
    with pytest.raises(PySparkException, match="Not a yyyy-MM-dd date: 2025-02-29"):
        parse_strict("2025-02-29")


def test_period_start_rejects_week_grain(spark):
    with pytest.raises(ValueError, match="Unknown grain"):
        period_start("order_date", "week")
