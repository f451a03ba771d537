"""Command-line interface with one subcommand per job and job parameters exposed as options."""

import argparse
import inspect
import json
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lanewise import catalog
from lanewise.domain import DateRange
from lanewise.plans.dashboard.kpis import register_views
from lanewise.plans.staging.csv_import import import_csv
from lanewise.plans.warehouse.exports import files_to_fact
from lanewise.session import build_session
from lanewise.sources.csv_files import write_csv
from lanewise.sources.tables import store
from lanewise.sources.warehouse import TABLE_FOLDERS, read_star
from lanewise.streaming.feed import TriggerConfig

_WRITERS = {"parquet": store, "csv": write_csv}


def date_range(text: str) -> DateRange:
    """Parse a date range such as ``2025-01-01..2025-06-30``."""
    start_date, end_date = map(date.fromisoformat, text.split(".."))
    return DateRange(start_date, end_date)


# Parser for each option type. Options of any other type are parsed as JSON.
_OPTION_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    DateRange: date_range,
    TriggerConfig: TriggerConfig,
}


def query_star(
    spark: SparkSession, data_dir: str, statement: str = "SHOW VIEWS"
) -> DataFrame:
    """Run an ad hoc SQL query against the star schema and the KPI views."""
    star = read_star(spark, data_dir)
    for table, view in TABLE_FOLDERS.items():
        getattr(star, table).createOrReplaceTempView(view)
    register_views(star)
    return spark.sql(statement)


def _get_option_parser(option: inspect.Parameter) -> Callable[[str], object]:
    option_types = (option.annotation, *typing.get_args(option.annotation))
    is_optional = type(None) in option_types
    return _OPTION_PARSERS.get(
        option_types[1] if is_optional else option.annotation, json.loads
    )


def build_parser(jobs: Sequence[catalog.Job] = ()) -> argparse.ArgumentParser:
    """Build a parser with a subcommand for each of ``jobs`` (default: all warehouse jobs)."""
    parser = argparse.ArgumentParser(
        prog="lanewise", description="Shipment analytics on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    tools = {
        "sql": query_star,
        "import_csv": import_csv,
        "files_to_fact": files_to_fact,
    }
    for job in jobs or [
        *catalog.jobs().values(),
        *map(catalog.Job._make, tools.items()),
    ]:
        command = subparsers.add_parser(
            job.name,
            help=job.purpose.replace("%", "%%"),
            description=inspect.getdoc(job.run),
        )
        command.set_defaults(job=job)
        command.add_argument(
            "data_dir", help="folder of the input tables, or of a warehouse"
        )
        for option in job.options:
            command.add_argument(
                f"--{option.name.replace('_', '-')}",
                type=_get_option_parser(option),
                default=option.default,
                required=option.default is option.empty,
            )
        command.add_argument("--save", metavar="PATH", help="where to write the result")
        command.add_argument(
            "--format", choices=_WRITERS, default="parquet", help="of --save"
        )
        command.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to show"
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Sequence[catalog.Job] = ()) -> None:
    """Run the job specified on the command line."""
    args = build_parser(jobs).parse_args(argv)
    options = {option.name: getattr(args, option.name) for option in args.job.options}
    spark = build_session(f"lanewise {args.job.name}")
    result_df = args.job.run(spark, args.data_dir, **options)
    if args.save:
        _WRITERS[args.format](result_df, args.save)
    else:
        result_df.show(args.show, truncate=40)
