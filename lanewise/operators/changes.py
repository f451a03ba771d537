"""Upserts into stored tables, and aggregates maintained incrementally from their change logs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from lanewise.functions.arithmetic import MONEY_TOTAL_TYPE, as_column
from lanewise.functions.measures import BASE_METRICS
from lanewise.operators.relational import null_safe_join
from lanewise.sources.scratch import materialize
from lanewise.sources.tables import SIGN_COLUMN, StoredTable

PREVIOUS_COL = "previous"

# Values of the action column, which records how upserts have changed a row since the initial load.
KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"


def with_previous_row(table: StoredTable, incoming: DataFrame) -> DataFrame:
    """Add a ``previous`` struct holding the stored row with the same key, or null if none exists.

    ``incoming`` has one row per key. It is materialized first so that its size is known: a small
    batch is broadcast, and the stored table is then scanned once without a shuffle.
    """
    if not table.version():
        return incoming.withColumn(PREVIOUS_COL, F.lit(None).cast(table.schema))
    incoming = materialize(incoming)
    existing_df = materialize(table.lookup(incoming))
    previous_df = existing_df.select(
        *table.key, F.struct(*existing_df.columns).alias(PREVIOUS_COL)
    )
    return null_safe_join(incoming, previous_df, table.key, "left")


def previous(*names: str) -> Column:
    """Return a struct of the stored values of ``names``, to compare with ``F.struct(*names)``."""
    return F.struct(*[F.col(PREVIOUS_COL)[name].alias(name) for name in names])


def is_new_key() -> Column:
    """Return whether the table has no row for this key yet."""
    return F.col(PREVIOUS_COL).isNull()


def upsert_action() -> Column:
    """Return the action for an upserted row. Inserted rows stay ``inserted`` on later upserts."""
    was_inserted = F.col(PREVIOUS_COL)["action"] == INSERTED
    return F.when(is_new_key() | was_inserted, INSERTED).otherwise(UPDATED)


def stored_action() -> Column:
    """Return a stored row's action, defaulting to ``kept`` because a full load leaves it null."""
    return F.coalesce("action", F.lit(KEPT)).alias("action")


def get_previous_rows(df: DataFrame) -> DataFrame:
    """Extract the matched stored rows from the output of :func:`with_previous_row`."""
    return df.where(~is_new_key()).select(f"{PREVIOUS_COL}.*")


def upsert(table: StoredTable, df: DataFrame, version: int | None = None) -> None:
    """Upsert the output of :func:`with_previous_row`, replacing the matched stored rows."""
    table.apply(df, get_previous_rows(df), version)


class IncrementalTotals:
    """Per-group totals over a stored orders table, updated incrementally from its change log.

    A retracted order is subtracted from the group it was counted in. The totals are stored with
    the version of the orders table they reflect, so no change is applied twice.
    """

    def __init__(
        self,
        orders: StoredTable,
        path: str,
        by: Mapping[str, Column | str],
        totals: Sequence[str],
    ):
        self._orders = orders
        self._by = by
        self._totals = list(dict.fromkeys(["order_count", *totals]))
        schema = self._summed(self._contributions(0, 0)).schema
        self.table = StoredTable(orders.spark, path, schema)

    def catch_up(self) -> None:
        """Apply all order changes made since the totals were last updated."""
        applied_version = self.table.version()
        latest_version = self._orders.version()
        if applied_version < latest_version:
            combined_df = self.table.read().unionByName(
                self._contributions(applied_version, latest_version)
            )
            self.table.replace(self._summed(combined_df), latest_version)

    def _contributions(self, after_version: int, through_version: int) -> DataFrame:
        return self._orders.changes(after_version, through_version).select(
            *[as_column(value).alias(name) for name, value in self._by.items()],
            *[
                (BASE_METRICS[name]() * F.col(SIGN_COLUMN)).alias(name)
                for name in self._totals
            ],
        )

    def _summed(self, df: DataFrame) -> DataFrame:
        def sum_metric(name: str) -> Column:
            total = F.sum(name)
            if isinstance(df.schema[name].dataType, DecimalType):
                total = total.cast(MONEY_TOTAL_TYPE)
            # A sum reverts to null, not zero, once all its values have been retracted.
            count_col = name.removesuffix("_sum") + "_count"
            return (
                F.when(F.sum(count_col) > 0, total)
                if count_col in self._totals
                else total
            )

        totals_df = df.groupBy(*self._by).agg(
            *[sum_metric(name).alias(name) for name in self._totals]
        )
        return totals_df.where(F.col("order_count") > 0)
