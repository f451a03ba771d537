"""Versioned Parquet tables with atomic overwrite, append and upsert."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanewise.operators.relational import build_pruning_filter, null_safe_join
from lanewise.sources import versions
from lanewise.sources.schemas import (
    INT,
    LONG,
    validate_schema,
    column_types,
    build_schema,
)

SIGN_COLUMN = "_sign"
_VERSION_COLUMN = "_version"


@dataclass(frozen=True)
class StoredTable:
    """A merge-on-read table: a snapshot plus later change sets, in version folders under ``path``.

    A change set holds only inserted and deleted rows, so its write cost is independent of table
    size. ``key`` identifies a row and is compared null-safely; a table that is only overwritten
    or appended to needs none. The table is compacted after ``max_changes`` change sets to bound
    read cost. Snapshot files get Bloom filters on the ``searched_by`` columns, so that point
    lookups skip most of them.

    For idempotent writes, such as from a restarted stream, pass the ``version`` that the write
    should create. If the table is already at that version, the write is a no-op.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    max_changes: int = 200
    searched_by: Sequence[str] = ()

    def version(self) -> int:
        """Return the latest committed version, or 0 if the table has never been written."""
        return versions.latest_version_number(self.spark, self.path)

    def has_reached(self, version: int) -> bool:
        """Return whether ``version`` is committed. Only the latest version may be replayed."""
        current = self.version()
        if current > version:
            raise ValueError(
                f"{self.path} is past version {version}; was a checkpoint lost?"
            )
        return current == version

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the latest version, or version ``as_of``. Later writes don't affect the result."""
        chain = versions.resolve_version_chain(self.spark, self.path, as_of)
        snapshot = self._scan(
            [v for v in chain if v.kind == versions.SNAPSHOT], self.schema
        )
        change_versions = [v for v in chain if v.kind == versions.CHANGES]
        if not change_versions:
            return snapshot

        changes = self._scan_changes(change_versions)
        inserts = changes.where(F.col(SIGN_COLUMN) > 0).drop(SIGN_COLUMN)
        merged_df = snapshot.withColumn(_VERSION_COLUMN, F.lit(0)).unionByName(inserts)
        if self.key:
            deletes = changes.where(F.col(SIGN_COLUMN) < 0)
            tombstones = deletes.select(
                *self.key, F.col(_VERSION_COLUMN).alias("_removed_in")
            )
            is_older = F.col(_VERSION_COLUMN) < F.col("_removed_in")
            merged_df = null_safe_join(
                merged_df, tombstones, self.key, "left_anti", also=is_older
            )
        return merged_df.drop(_VERSION_COLUMN)

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the rows whose key is in ``keys``, which should be cheap to scan twice."""
        pruned_df = self.read().where(build_pruning_filter(keys, self.key[0]))
        return null_safe_join(pruned_df, keys.select(*self.key), self.key, "left_semi")

    def changes(self, start: int, end: int) -> DataFrame:
        """Return inserts (``SIGN_COLUMN`` 1) and deletes (-1) in versions ``(start, end]``."""
        history = versions.list_versions(self.spark, self.path)
        change_versions = [
            v for v in history if start < v.number <= end and v.kind == versions.CHANGES
        ]
        if len(change_versions) == end - start:
            return self._scan_changes(change_versions).drop(_VERSION_COLUMN)
        # The table was overwritten in this range: emit new rows as inserts and old rows as deletes.
        return self._signed(self.read(end), 1).unionByName(
            self._signed(self.read(start), -1)
        )

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``rows``."""
        if new_version := self._number_to_write(version):
            self._write_snapshot(rows, new_version)

    def apply(
        self,
        inserts: DataFrame,
        deletes: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Commit ``deletes`` and ``inserts`` as a single change set.

        ``deletes`` needs only the key columns, unless this table's changes feed incremental totals.
        """
        if new_version := self._number_to_write(version):
            changes = self._signed(inserts, 1)
            if deletes is not None:
                columns = [
                    n
                    for n in self.schema.names
                    if n in self.key or n in deletes.columns
                ]
                tombstones = deletes.select(*columns, F.lit(-1).alias(SIGN_COLUMN))
                changes = changes.unionByName(tombstones, allowMissingColumns=True)
            self._write_changes(changes, new_version)

    def upsert(
        self, rows: DataFrame, replaces: Column, version: int | None = None
    ) -> None:
        """Upsert ``rows`` in one pass. Where ``replaces`` is true, the existing row is replaced."""
        if new_version := self._number_to_write(version):
            signs = F.when(replaces, F.lit([-1, 1])).otherwise(F.lit([1]))
            value_columns = [name for name in self.schema.names if name not in self.key]
            changes = rows.withColumn(SIGN_COLUMN, F.explode(signs)).withColumns(
                {
                    name: F.when(F.col(SIGN_COLUMN) > 0, F.col(name))
                    for name in value_columns
                }
            )
            self._write_changes(self._conformed(changes, SIGN_COLUMN), new_version)

    def compact(self) -> None:
        """Merge the change sets into a snapshot with the same version number to speed up reads."""
        history = versions.list_versions(self.spark, self.path)
        if history and history[-1].kind == versions.CHANGES:
            self._write_snapshot(self.read(), history[-1].number)

    def _number_to_write(self, version: int | None) -> int | None:
        if version is None:
            return self.version() + 1
        return None if self.has_reached(version) else version

    def _write_snapshot(self, rows: DataFrame, version: int) -> None:
        writer = (
            self._conformed(rows)
            .write.format("parquet")
            .partitionBy(*self.partition_by)
        )
        bloom_options = {
            f"parquet.bloom.filter.enabled#{name}": "true" for name in self.searched_by
        }
        writer = writer.options(**bloom_options).option(
            "parquet.bloom.filter.adaptive.enabled", "true"
        )
        versions.publish(
            writer, versions.new_version_folder(self.path, version, versions.SNAPSHOT)
        )

    def _write_changes(self, changes: DataFrame, version: int) -> None:
        writer = changes.withColumn(
            _VERSION_COLUMN, F.lit(version).cast(LONG)
        ).write.format("parquet")
        versions.publish(
            writer, versions.new_version_folder(self.path, version, versions.CHANGES)
        )
        if (
            len(versions.resolve_version_chain(self.spark, self.path))
            > self.max_changes
        ):
            self.compact()

    def _conformed(self, rows: DataFrame, *extra_columns: str) -> DataFrame:
        validate_schema(self.path, rows.schema, self.schema)
        return rows.select(*self.schema.names, *extra_columns)

    def _signed(self, rows: DataFrame, sign: int) -> DataFrame:
        return self._conformed(rows).withColumn(SIGN_COLUMN, F.lit(sign))

    def _scan_changes(self, change_versions: list[versions.Version]) -> DataFrame:
        metadata_columns = {SIGN_COLUMN: INT, _VERSION_COLUMN: LONG}
        return self._scan(
            change_versions,
            build_schema(**column_types(self.schema), **metadata_columns),
        )

    def _scan(
        self, table_versions: list[versions.Version], schema: StructType
    ) -> DataFrame:
        if not table_versions:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(1).select(*null_columns).where(F.lit(False))
        folders = [version.folder for version in table_versions]
        return self.spark.read.schema(schema).parquet(*folders).select(*schema.names)


def store(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = StoredTable(rows.sparkSession, path, rows.schema)
    table.replace(rows)
    return table.read()
