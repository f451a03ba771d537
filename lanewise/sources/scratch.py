"""Temporary tables for intermediate results, stored in the cluster's shared checkpoint folder."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from lanewise.sources.filesystem import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("scratch_scope")
_folders_by_dataframe: WeakKeyDictionary[DataFrame, TemporaryFolder] = (
    WeakKeyDictionary()
)


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder, or a warehouse subfolder. All executors can access both."""
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (
        root or f"{spark.conf.get('spark.sql.warehouse.dir')}/lanewise-scratch"
    ).rstrip("/")


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` or, for a trial run, a shared folder deleted on application exit."""
    return output_dir or TemporaryFolder(spark, shared_root(spark)).path


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read it back.

    The table survives executor loss, truncates the lineage and is deleted on application exit at
    the latest. Unlike a cache or a checkpoint, it allows column pruning and gives the optimizer
    accurate size statistics: a join broadcasts it only if it is small, and can otherwise split
    skewed partitions. ``spark`` is the session to read it with, by default that of ``rows``.
    """
    spark = spark or rows.sparkSession
    folder = TemporaryFolder(spark, shared_root(spark))
    _scoped_folders.get([]).append(folder)
    rows.write.parquet(f"{folder.path}/rows")
    materialized_df = spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")
    _folders_by_dataframe[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing materialized DataFrames. They must not be read afterwards."""
    for df in dfs:
        _folders_by_dataframe.pop(df).remove()


def materialize_and_release(previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Materialize ``next_df``, then release ``previous_df`` from the preceding iteration."""
    next_df = materialize(next_df)
    release(previous_df)
    return next_df


@contextmanager
def scratch_scope() -> Iterator[list[TemporaryFolder]]:
    """Delete the tables materialized in this block on exit. Write out any results before then."""
    folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield folders
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def keeps_only_result(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate ``compute`` to materialize its result and delete its intermediate tables."""

    @wraps(compute)
    def wrapper(*args, **kwargs) -> DataFrame:
        with scratch_scope() as folders:
            result = compute(*args, **kwargs)
            if _folders_by_dataframe.get(result) not in folders:
                result = materialize(result)
            folders.remove(_folders_by_dataframe[result])
        _scoped_folders.get([]).append(_folders_by_dataframe[result])
        return result

    return wrapper
