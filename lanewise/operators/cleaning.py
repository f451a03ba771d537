"""Validate and deduplicate raw shipment records into one row per order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.domain import UNKNOWN_STATUS
from lanewise.functions import shipments
from lanewise.functions.dates import parse_date
from lanewise.operators.ordered import with_running_aggregates
from lanewise.operators.relational import (
    prevent_filter_pushdown,
    first_per_group,
    flag_possible_matches,
)
from lanewise.sources.schemas import DATE_COLUMNS, RECORD
from lanewise.sources.scratch import materialize

ARRIVAL_COL = "ingest_seq"

DERIVED_COLUMNS = {
    "actual_days": shipments.actual_days,
    "promised_days": shipments.promised_days,
    "sla_flag": shipments.sla_flag,
    "margin": shipments.order_margin,
}


def normalize_dates(records: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the three date columns. Invalid dates become null, or fail the job if ``strict``."""
    return records.withColumns(
        {name: parse_date(name, strict) for name in DATE_COLUMNS}
    )


def fill_missing_status(records: DataFrame) -> DataFrame:
    """Replace a null status with ``UNKNOWN_STATUS``."""
    return records.withColumn("status", F.coalesce("status", F.lit(UNKNOWN_STATUS)))


def filter_valid(records: DataFrame) -> DataFrame:
    """Keep the records that have an order date and a positive sales amount."""
    return records.where(shipments.is_valid())


def get_valid_records(records: DataFrame) -> DataFrame:
    """Parse the dates of raw records and return those that pass validation."""
    return filter_valid(prevent_filter_pushdown(normalize_dates(records), "order_date"))


def _earliest_sort_key(arrival: str | None) -> list[Column]:
    value_cols = [
        name for name in RECORD.names if name not in ("order_id", "order_date")
    ]
    tiebreak_cols = [arrival] if arrival else value_cols
    return [F.asc_nulls_last(name) for name in ("order_date", *tiebreak_cols)]


def dedup_earliest(records: DataFrame, arrival: str | None = ARRIVAL_COL) -> DataFrame:
    """Deduplicate by order id, keeping the earliest order date. Null ids count as one order.

    Ties are broken by the lowest value of the ``arrival`` column. If there is no such column, pass
    ``None`` to break ties on the other record columns, nulls last, so the result is deterministic.
    """
    return first_per_group(records, ["order_id"], _earliest_sort_key(arrival))


def dedup_first_seen(records: DataFrame, arrival: str = ARRIVAL_COL) -> DataFrame:
    """Deduplicate by order id, keeping the first record ingested, even if it is invalid."""
    return first_per_group(records, ["order_id"], [arrival])


def duplicate_rank(records: DataFrame, arrival: str = ARRIVAL_COL) -> DataFrame:
    """Rank each order's valid records in ``duplicate_rank``; :func:`dedup_earliest` keeps rank 1.

    Every record also gets ``kept_arrival``, the ``arrival`` of its order's rank 1 record, if any.
    """
    is_valid = shipments.is_valid()
    # Valid records sort first, so every record's window frame includes the retained record.
    ranked_df = with_running_aggregates(
        records,
        ["order_id"],
        [~is_valid, "order_date", arrival],
        duplicate_rank=(F.sum, F.lit(1)),
        kept_arrival=(F.min, F.when(is_valid, F.struct("order_date", arrival))),
    )
    rank = F.col("duplicate_rank")
    kept_arrival = F.col("kept_arrival")[arrival]
    return ranked_df.withColumns(
        {"duplicate_rank": F.when(is_valid, rank), "kept_arrival": kept_arrival}
    )


def rejection_reason() -> Column:
    """Return the reason a raw record fails validation, or null if it is valid."""
    return (
        F.when(F.col("order_date").isNull(), "missing_order_date")
        .when(parse_date("order_date").isNull(), "bad_order_date")
        .when(F.col("sales_amount").isNull(), "missing_sales")
        .when(F.col("sales_amount") <= 0, "non_positive_sales")
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the raw records that fail validation, unchanged apart from an added ``reason``."""
    return records.withColumn("reason", rejection_reason()).where(
        F.col("reason").isNotNull()
    )


def derive_columns(records: DataFrame) -> DataFrame:
    """Add the actual and promised lead times, the SLA flag and the margin."""
    return records.withColumns(
        {name: derive() for name, derive in DERIVED_COLUMNS.items()}
    )


def clean_orders(staging: DataFrame, arrival: str | None = ARRIVAL_COL) -> DataFrame:
    """Return one row per order, with derived columns. All reports are based on this dataset.

    Validation runs before deduplication, so an invalid first record doesn't drop the whole order.
    """
    return derive_columns(
        fill_missing_status(dedup_earliest(get_valid_records(staging), arrival))
    )


def clean_orders_where(
    staging: DataFrame, condition: Column, arrival: str | None = ARRIVAL_COL
) -> DataFrame:
    """Return the rows of :func:`clean_orders` that match a highly selective ``condition``.

    A first pass finds the orders with at least one matching record, and only those are shuffled
    and sorted. All their records are needed, since the one kept by deduplication may not match.
    """
    matching_df = derive_columns(fill_missing_status(get_valid_records(staging))).where(
        condition
    )
    id_hashes = matching_df.select(F.hash("order_id").alias("hash"))
    records = flag_possible_matches(staging, "order_id", id_hashes, "_wanted")
    return clean_orders(records.where("_wanted").drop("_wanted"), arrival).where(
        condition
    )


def materialize_clean_orders(
    staging: DataFrame, arrival: str | None = ARRIVAL_COL
) -> DataFrame:
    """Materialize the twelve record columns of :func:`clean_orders` for repeated scans.

    Most orders have a single record. A first pass over the id hashes finds possible duplicates,
    and only those records are shuffled and sorted for deduplication.
    """
    id_hashes = staging.select(F.hash("order_id").alias("hash"))
    duplicate_hashes = (
        id_hashes.groupBy("hash").count().where("count > 1").select("hash")
    )
    records = get_valid_records(staging).select(
        *RECORD.names, *{arrival} - {None, *RECORD.names}
    )
    records = materialize(
        flag_possible_matches(records, "order_id", duplicate_hashes, "_contested")
    )
    is_possible_duplicate = F.col("_contested")
    deduped_df = materialize(
        dedup_earliest(records.where(is_possible_duplicate), arrival)
    )
    return fill_missing_status(
        records.where(~is_possible_duplicate).union(deduped_df)
    ).select(*RECORD.names)
