"""CSV import and export, in the dialect of spreadsheets and dashboard tools."""

import csv
import io
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanewise.sources import filesystem, schemas

# UTF-8 with a header. Quotes are escaped by doubling; backslashes and whitespace are preserved.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}
_LINE_END = "\n"
# Spark's default format truncates timestamps to milliseconds.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Multiline CSV files are not splittable, so cap each file at a size that one task can handle.
_ROWS_PER_FILE = 2_000_000
_FILE_NAME = "rows-{:07d}.csv"
_ANY_FILE_NAME = f"rows-{'[0-9]' * 7}.csv"


def write_csv(
    rows: DataFrame, path: str, headers: Mapping[str, str] | None = None
) -> None:
    """Overwrite the CSV table in the folder ``path``, writing nulls as empty fields.

    File names are deterministic, so reruns don't leave duplicate rows in the folder. Files are
    staged in a sibling temporary folder, so a failure during staging leaves the old table intact.
    Stale files from earlier runs are truncated to the header rather than deleted.

    ``headers`` maps column names to CSV header names.
    """
    spark = rows.sparkSession
    rows = rows.withColumnsRenamed(dict(headers or {}))
    writer = rows.write.options(
        **CSV_OPTIONS, lineSep=_LINE_END, timestampNTZFormat=_TIMESTAMP_FORMAT
    )
    temp_dir = filesystem.TemporaryFolder(spark, f"{path}/..")
    try:
        writer.option("maxRecordsPerFile", _ROWS_PER_FILE).csv(f"{temp_dir.path}/rows")
        part_files = filesystem.list_files(spark, f"{temp_dir.path}/rows", "part-*")
        parts_by_name = {
            _FILE_NAME.format(index): part for index, part in enumerate(part_files)
        }
        for name, part in parts_by_name.items():
            filesystem.replace_file(
                spark, f"{temp_dir.path}/rows/{part}", f"{path}/{name}"
            )
    finally:
        temp_dir.remove()
    csv.writer(header := io.StringIO(), lineterminator=_LINE_END).writerow(rows.columns)
    for name in set(filesystem.list_files(spark, path, _ANY_FILE_NAME)) - set(
        parts_by_name
    ):
        filesystem.write_text(spark, f"{path}/{name}", header.getvalue())
    filesystem.mark_complete(spark, path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    headers: Mapping[str, str] | None = None,
    exported_only: bool = False,
) -> DataFrame:
    """Read CSV files with an explicit schema. Empty fields, quoted or not, are read as null.

    ``headers`` maps column names to CSV header names. An unexpected header, or a value that
    can't be parsed as its column's type, fails the job. ``exported_only`` skips files that don't
    match the naming pattern of :func:`write_csv`.
    """
    header_names = {
        field.name: (headers or {}).get(field.name, field.name) for field in schema
    }
    # Tools that store nullable integers as floats write 3 as "3.0".
    file_types = {
        header_names[field.name]: (
            schemas.DOUBLE if field.dataType == schemas.INT else field.dataType
        )
        for field in schema
    }
    reader = spark.read.schema(schemas.build_schema(**file_types)).options(
        **CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    if filesystem.is_complete(spark, path):
        # Line ending detection drops NUL characters, so only use it for external files.
        reader = reader.option("lineSep", _LINE_END)
    if exported_only:
        reader = reader.option("pathGlobFilter", _ANY_FILE_NAME)
    return reader.csv(path).select(
        *[
            F.col(header_names[field.name]).cast(field.dataType).alias(field.name)
            for field in schema
        ]
    )
