"""Load CSV exports line by line, so that a malformed line cannot corrupt adjacent records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.operators.relational import prevent_filter_pushdown, build_range_filter
from lanewise.sources import schemas
from lanewise.sources.concurrency import run_concurrently
from lanewise.sources.inputs import read_input
from lanewise.sources.scratch import resolve_output_folder
from lanewise.sources.tables import StoredTable

LOADED_RECORD_SCHEMA = schemas.build_schema(
    line_id=schemas.LONG, **schemas.column_types(schemas.RECORD)
)

# Spark's CSV parser accepts stray quotes and reads "5,50" as 550, so the schema is enforced by a
# regex. Possessive quantifiers prevent backtracking, keeping match time linear in line length.
_TEXT_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_NUMBER_PATTERN = r"(?:-?[0-9]{1,16}(?:\.[0-9]{1,2})?)?"
_FIELD_PATTERNS = {
    schemas.TEXT: _TEXT_PATTERN,
    schemas.MONEY: f'"{_NUMBER_PATTERN}"|{_NUMBER_PATTERN}',
}
_RECORD_PATTERN = (
    r"\A"
    + ",".join(f"(?:{_FIELD_PATTERNS[f.dataType]})" for f in schemas.RECORD)
    + r"\z"
)


def split_valid_and_malformed_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split CSV lines into valid and malformed DataFrames.

    A valid line has twelve properly quoted fields, and its amounts are plain numbers or empty.
    Headers and empty lines are excluded from both results.
    """
    data_lines = lines.where((F.col("line_no") != 1) & (F.col("line_text") != ""))
    is_valid = F.col("line_text").rlike(_RECORD_PATTERN)
    return data_lines.where(is_valid), data_lines.where(~is_valid)


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse valid lines into typed columns. Empty fields become null, and nothing is trimmed."""
    terminated_line = F.concat("line_text", F.lit(","))
    fields = F.regexp_extract_all(terminated_line, F.lit(f"({_TEXT_PATTERN}),"), 1)
    tokenized = prevent_filter_pushdown(lines.withColumn("fields", fields), "fields")
    columns = []
    for index, field in enumerate(schemas.RECORD):
        raw = F.col("fields")[index]
        unquoted = F.replace(
            F.substring(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"')
        )
        text = F.when(raw.startswith('"'), unquoted).otherwise(raw)
        columns.append(
            F.when(~raw.isin("", '""'), text).try_cast(field.dataType).alias(field.name)
        )
    return tokenized.select("line_id", *columns)


def load_csv_lines(
    lines: DataFrame, staging: StoredTable, quarantine: StoredTable
) -> None:
    """Append parsed records to ``staging`` and raw malformed lines to ``quarantine``.

    Line ids already in the target table are skipped, so the load is idempotent.
    """
    in_batch_range = build_range_filter(lines, "line_id")

    def append_new_rows(table: StoredTable, df: DataFrame) -> None:
        table.apply(df.join(table.read().where(in_batch_range), "line_id", "left_anti"))

    valid_lines, malformed_lines = split_valid_and_malformed_lines(lines)
    run_concurrently(
        lines.sparkSession,
        [
            partial(append_new_rows, staging, parse_records(valid_lines)),
            partial(append_new_rows, quarantine, malformed_lines),
        ],
    )


def run_staging_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV lines into a typed table, quarantine malformed ones and report each line's status."""
    folder = resolve_output_folder(spark, output_dir)
    staging = StoredTable(spark, f"{folder}/csv_staging", LOADED_RECORD_SCHEMA)
    quarantine = StoredTable(spark, f"{folder}/csv_quarantine", schemas.CSV_LINES)
    load_csv_lines(
        read_input(spark, data_dir, "staging_csv_lines"), staging, quarantine
    )

    loaded = staging.read().select(
        "line_id", F.lit(True).alias("loaded"), *schemas.RECORD.names
    )
    rejected = quarantine.read().select("line_id", F.lit(False).alias("loaded"))
    return loaded.unionByName(rejected, allowMissingColumns=True)
