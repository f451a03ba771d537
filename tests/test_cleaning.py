"""Test cleaning, both fact table builds and the dimensions against known results."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lanewise.domain import LATE, ON_TIME, PENDING, DateRange
from lanewise.functions.keys import prefixed_key
from lanewise.operators import cleaning, dimensions
from lanewise.operators.fact import build_basic_fact
from lanewise.operators.star import join_star, promised_date
from lanewise.plans.staging.arrivals import (
    STORED_STAGING_SCHEMA,
    append_batch,
    get_first_rows,
)
from lanewise.plans.warehouse.audits import reconcile_fact_builds
from lanewise.sources import schemas
from lanewise.sources.tables import StoredTable
from tests.edge_cases import edge_staging
from tests.support import (
    assert_same_rows,
    batch,
    day,
    index_by_key,
    orders,
    record,
    to_sorted_rows,
    staging,
)


def test_enriched_fact(star):
    derived_cols = (
        "actual_days",
        "promised_days",
        "sla_flag",
        "margin",
        "purchase_seq",
    )
    assert to_sorted_rows(
        star.fact.select("order_id", *derived_cols, "moving_avg_days")
    ) == [
        ("X01", 3, 3, ON_TIME, 70, 1, 3.0),
        ("X02", 8, 3, LATE, Decimal("279.50"), 2, 5.5),
        ("X03", None, 5, PENDING, Decimal("-19.25"), 1, None),
        ("X04", 6, 4, LATE, 185, 2, 6.0),
        ("X05", 3, 4, ON_TIME, 188, 3, 4.5),
        ("X07", 2, 3, ON_TIME, 200, 3, 4.33),
        ("X08", 4, 4, ON_TIME, Decimal("51.50"), 1, 4.0),
    ]
    assert index_by_key(star.fact, "order_id")["X07"]["status"] == "Desconocido"


def test_basic_fact_keeps_first_record_per_order_and_drops_it_if_invalid(spark):
    fact = index_by_key(build_basic_fact(edge_staging(spark)), "order_id")
    assert sorted(fact) == ["X01", "X02", "X03", "X05", "X07", "X08"]
    assert (fact["X05"]["sales_amount"], fact["X07"]["status"]) == (500, None)


def test_reconciliation_reports_differences_between_fact_builds(spark):
    assert to_sorted_rows(reconcile_fact_builds(edge_staging(spark))) == [
        ("X04", "only_enriched", 60, None, 300, None, 300),
        ("X05", "other_row", 80, 70, 450, 500, -50),
    ]


def test_deduplication_keeps_rank_one_and_is_idempotent(spark):
    valid_df = cleaning.get_valid_records(edge_staging(spark))
    deduped_df = cleaning.dedup_earliest(valid_df)
    rank_one_df = cleaning.duplicate_rank(valid_df).where("duplicate_rank = 1")
    assert_same_rows(rank_one_df.select(*deduped_df.columns), deduped_df)
    assert_same_rows(cleaning.dedup_earliest(deduped_df), deduped_df)


def test_deduplication_orders_by_values_without_arrival_column(spark):
    duplicates = [record("A", sales_amount=7), record("A", sales_amount=5)]
    for records in (duplicates, duplicates[::-1]):
        records_df = staging(spark, records).select(*schemas.RECORD.names)
        assert cleaning.clean_orders(records_df, arrival=None).first().sales_amount == 5


def test_null_ids_are_deduplicated_and_null_promised_date_is_late(spark):
    cleaned_df = orders(spark, [record(None, promised_date=None), record(None)])
    assert to_sorted_rows(cleaned_df.select("order_id", "sla_flag")) == [(None, LATE)]


def test_append_keeps_duplicates_and_continues_ingest_seq(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), STORED_STAGING_SCHEMA)
    table.replace(staging(spark, [record("A")]).withColumn("load_id", F.lit("first")))
    append_batch(table, batch(spark, [record("B"), record("A")]))
    result_df = get_first_rows(table.read()).select(
        "position", "ingest_seq", "order_id"
    )
    assert to_sorted_rows(result_df) == [(1, 10, "A"), (2, 11, "B"), (3, 12, "A")]


def test_promised_date_is_derived_from_carrier_sla(star):
    derived = index_by_key(
        promised_date(star.fact.drop("promised_date"), star.carriers), "order_id"
    )
    assert derived["X02"]["promised_date"] == day("2024-03-03")
    assert derived["X08"]["promised_date"] is None


def test_calendar_pairs_iso_week_with_calendar_year(spark):
    calendar_df = dimensions.build_calendar_dim(
        spark, DateRange(day("2024-12-29"), day("2024-12-30"))
    )
    assert to_sorted_rows(calendar_df) == [
        (day("2024-12-29"), 2024, 4, 12, "December", 52, "Sunday"),
        (day("2024-12-30"), 2024, 4, 12, "December", 1, "Monday"),
    ]


def test_dimension_maps_columns_from_different_source_schema(spark):
    source_df = spark.range(7, 8).withColumns(
        {"name": F.lit("Swift"), "sla_days": F.lit("3")}
    )
    dim_df = dimensions.carrier_dim(
        source_df, carrier_id=prefixed_key("K-", "id"), carrier_name="name"
    )
    assert to_sorted_rows(dim_df) == [("K-7", "Swift", 3)]
    with pytest.raises(ValueError, match="no column colour"):
        dimensions.carrier_dim(source_df, colour="name")


def test_joins_only_required_dimensions(star):
    joined_df = join_star(star, ["segment", "quarter", "status"])
    assert joined_df.count() == 7
    assert "carrier_name" not in joined_df.columns
    with pytest.raises(ValueError, match="no column colour"):
        join_star(star, ["colour"])
