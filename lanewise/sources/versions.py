"""Numbered version folders, which make outputs safe to overwrite and jobs safe to restart.

Each write goes to a new folder and is committed by its ``_SUCCESS`` marker. Readers never see a
partial write, a failed run leaves the last committed version in place, and no files need to be
overwritten or deleted. Concurrent writers to the same output are not supported.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple

from pyspark.sql import DataFrameWriter, SparkSession

from lanewise.sources.filesystem import list_completed_folders

SNAPSHOT = "snapshot"
CHANGES = "changes"

_VERSION_FOLDER_PATTERN = re.compile(rf"(\d+)-({SNAPSHOT}|{CHANGES})-[0-9a-f]+")


class Version(NamedTuple):
    """A committed write: either a full snapshot or a change set against the previous version."""

    number: int
    kind: str
    folder: str


class VersionCache:
    """Caches version histories so that a long-running writer lists each table only once."""

    def __init__(self):
        self.histories: dict[str, list[Version]] = {}

    @contextmanager
    def in_use(self) -> Iterator[None]:
        """Use this cache for listings within the block, and update it on each publish."""
        token = _version_cache.set(self)
        try:
            yield
        finally:
            _version_cache.reset(token)


_version_cache: ContextVar[VersionCache] = ContextVar("version_ledger")


def list_versions(spark: SparkSession, path: str) -> list[Version]:
    """List committed versions, oldest first. On a tie, the snapshot follows the change set."""
    histories = _version_cache.get(VersionCache()).histories
    if path not in histories:
        histories[path] = _parse_versions(path, list_completed_folders(spark, path))
    return histories[path]


def _parse_versions(path: str, names: list[str]) -> list[Version]:
    matches = map(_VERSION_FOLDER_PATTERN.fullmatch, names)
    return sorted(Version(int(m[1]), m[2], f"{path}/{m[0]}") for m in matches if m)


def resolve_version_chain(
    spark: SparkSession, path: str, as_of: int | None = None
) -> list[Version]:
    """Return the latest snapshot and its subsequent change sets, up to ``as_of`` if given."""
    history = [
        v for v in list_versions(spark, path) if as_of is None or v.number <= as_of
    ]
    snapshot_indices = [
        index for index, version in enumerate(history) if version.kind == SNAPSHOT
    ]
    chain = history[max(snapshot_indices, default=0) :]
    first = chain[0].number if snapshot_indices else 1
    last = (
        max((version.number for version in chain), default=0)
        if as_of is None
        else as_of
    )
    if [version.number for version in chain] != list(range(first, last + 1)):
        raise FileNotFoundError(
            f"{path} lacks an unbroken line of folders up to version {last}"
        )
    return chain


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the folders that the current version no longer needs, for a retention job to expire."""
    history = list_versions(spark, path)
    active = set(resolve_version_chain(spark, path))
    return [version.folder for version in history if version not in active]


def latest_version_number(spark: SparkSession, path: str) -> int:
    """Return the latest committed version number, or 0 if there is none."""
    return max((version.number for version in list_versions(spark, path)), default=0)


def latest_version_folder(spark: SparkSession, path: str) -> str:
    """Return the latest committed version's folder, or ``path`` for unversioned external data."""
    versions = list_versions(spark, path)
    return versions[-1].folder if versions else path


def new_version_folder(path: str, number: int, kind: str) -> str:
    """Return a unique folder path for one attempt at writing a version."""
    return f"{path}/{number:08d}-{kind}-{uuid.uuid4().hex[:12]}"


def next_snapshot_folder(spark: SparkSession, path: str) -> str:
    """Return a folder path for the next snapshot, which will supersede all earlier versions."""
    return new_version_folder(path, latest_version_number(spark, path) + 1, SNAPSHOT)


def publish(writer: DataFrameWriter, folder: str) -> None:
    """Write and commit ``folder``, even if the cluster disables ``_SUCCESS`` markers."""
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
        folder
    )
    path, _, name = folder.rpartition("/")
    _version_cache.get(VersionCache()).histories.get(path, []).extend(
        _parse_versions(path, [name])
    )
