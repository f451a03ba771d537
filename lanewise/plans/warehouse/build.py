"""Full builds of the fact table and the warehouse."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lanewise.domain import CALENDAR, DateRange
from lanewise.functions.measures import HEADLINE_MEASURES
from lanewise.operators.evaluation import evaluate_measures
from lanewise.operators.fact import build_enriched_fact, project_fact
from lanewise.plans.dashboard.kpis import register_views
from lanewise.plans.warehouse.publication import publish
from lanewise.sources import warehouse
from lanewise.sources.concurrency import run_concurrently
from lanewise.sources.inputs import validate_input_schemas, read_input
from lanewise.sources.scratch import resolve_output_folder, scratch_scope


@scratch_scope()
def build_fact(spark: SparkSession, data_dir: str, warehouse_dir: str) -> None:
    """Build the 18-column fact table from staging and overwrite the stored table."""
    fact = build_enriched_fact(read_input(spark, data_dir, "staging_shipments"))
    warehouse.fact_table(spark, warehouse_dir).replace(warehouse.with_order_year(fact))


def ensure_fact(spark: SparkSession, data_dir: str, warehouse_dir: str) -> None:
    """Build the fact table if it does not exist."""
    if not warehouse.fact_table(spark, warehouse_dir).version():
        validate_input_schemas(spark, data_dir, "staging_shipments")
        build_fact(spark, data_dir, warehouse_dir)


def refresh_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str, span: DateRange = CALENDAR
) -> None:
    """Overwrite the fact table and the four dimension tables, each atomically."""
    validate_input_schemas(spark, data_dir, *warehouse.STAR_INPUTS)
    source_star = warehouse.derive_star(spark, data_dir, span)
    dimension_writes = [
        partial(
            warehouse.dimension_table(spark, warehouse_dir, name).replace,
            getattr(source_star, name),
        )
        for name in warehouse.DIMENSION_SCHEMAS
    ]
    run_concurrently(
        spark, [partial(build_fact, spark, data_dir, warehouse_dir), *dimension_writes]
    )


def run_fact_enriched_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and deduplicate staging, derive the order columns and write the fact table."""
    validate_input_schemas(spark, data_dir, "staging_shipments")
    warehouse_dir = resolve_output_folder(spark, output_dir)
    build_fact(spark, data_dir, warehouse_dir)
    return project_fact(warehouse.fact_table(spark, warehouse_dir).read())


def run_warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    span: DateRange = CALENDAR,
) -> DataFrame:
    """Rebuild and publish the star schema and its KPI views, and return the headline measures.

    Each table is overwritten atomically, so an interrupted refresh is safe to rerun. Afterwards
    ``output_dir`` can be passed to the reports as their ``data_dir``.
    """
    warehouse_dir = resolve_output_folder(spark, output_dir)
    refresh_warehouse(spark, data_dir, warehouse_dir, span)
    star = publish(spark, warehouse_dir)
    register_views(star)
    return evaluate_measures(star, HEADLINE_MEASURES)
