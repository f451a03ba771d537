"""File and folder operations missing from Spark's API, for any Hadoop-compatible file system."""

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def list_completed_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the names of the folders in ``parent`` that have a ``_SUCCESS`` marker."""
    filesystem, marker_glob = _resolve_hadoop_path(
        spark, f"{escape_glob(parent)}/*/_SUCCESS"
    )
    markers = filesystem.globStatus(marker_glob) or []
    return [marker.getPath().getParent().getName() for marker in markers]


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create a ``_SUCCESS`` marker in a folder that Spark did not write directly."""
    filesystem, marker = _resolve_hadoop_path(spark, f"{folder}/_SUCCESS")
    filesystem.createNewFile(marker)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has a ``_SUCCESS`` marker."""
    filesystem, marker = _resolve_hadoop_path(spark, f"{folder}/_SUCCESS")
    return filesystem.isDirectory(marker.getParent()) and filesystem.exists(marker)


def list_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names of the files in ``folder`` that match the glob ``pattern``."""
    filesystem, file_glob = _resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    return sorted(
        status.getPath().getName() for status in filesystem.globStatus(file_glob) or []
    )


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` to ``target``, overwriting it atomically if the file system supports it."""
    filesystem, target_path = _resolve_hadoop_path(spark, target)
    filesystem.mkdirs(target_path.getParent())
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(
        filesystem.getUri(), filesystem.getConf()
    )
    file_context.rename(
        *map(filesystem.makeQualified, (hadoop.Path(source), target_path)), options
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to ``path``, overwriting any existing file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(filesystem.create(hadoop_path)) as stream:
        stream.write(text.encode())


class TemporaryFolder:
    """A unique folder under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/scratch-{uuid.uuid4().hex}"
        self._filesystem, self._location = _resolve_hadoop_path(spark, self.path)
        self._filesystem.mkdirs(self._location)
        self._filesystem.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._filesystem.delete(self._location, True)
        self._filesystem.cancelDeleteOnExit(self._location)
