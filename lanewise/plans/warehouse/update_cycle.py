"""One update cycle of a published warehouse: order corrections and customer updates."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions import measures as m
from lanewise.operators.evaluation import evaluate_measures
from lanewise.plans.warehouse.build import refresh_warehouse
from lanewise.plans.warehouse.corrections import correct_warehouse
from lanewise.plans.warehouse.customer_dimension import (
    apply_updates,
    current_customers_table,
)
from lanewise.plans.warehouse.publication import publish, read_published_star
from lanewise.sources.concurrency import run_concurrently
from lanewise.sources.inputs import validate_input_schemas, read_input
from lanewise.sources.scratch import resolve_output_folder
from lanewise.sources.tables import StoredTable
from lanewise.sources.warehouse import is_warehouse


def _write_stage_report(
    spark: SparkSession, warehouse_dir: str, stage: str, keep_first: bool = False
) -> DataFrame:
    """Compute measures from the published views in a separate session and write the report."""
    report_measures = (m.total_orders, m.total_sales, m.operating_margin, m.otdr)
    star = read_published_star(spark.newSession())
    report = evaluate_measures(star, report_measures, ["segment", "carrier_name"])
    table = StoredTable(spark, f"{warehouse_dir}/update_cycle/{stage}", report.schema)
    if not (keep_first and table.version()):
        table.replace(report)
    return table.read().select(F.lit(stage).alias("stage"), "*")


def run_warehouse_update_cycle(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply order corrections and customer updates to the published warehouse.

    If ``output_dir`` is not yet a warehouse, one is first built from staging. Returns measures per
    segment and carrier as seen by other sessions ``before`` the first cycle and ``after`` this
    one. The cycle is idempotent: rerunning or restarting it produces the same tables.
    """
    validate_input_schemas(spark, data_dir, "staging_batch", "customer_updates")
    warehouse_dir = resolve_output_folder(spark, output_dir)
    if not is_warehouse(spark, warehouse_dir):
        refresh_warehouse(spark, data_dir, warehouse_dir)
    publish(spark, warehouse_dir)
    before_report = _write_stage_report(spark, warehouse_dir, "before", keep_first=True)

    batch, updates = (
        read_input(spark, data_dir, name)
        for name in ("staging_batch", "customer_updates")
    )
    run_concurrently(
        spark,
        [
            partial(correct_warehouse, warehouse_dir, batch),
            partial(
                apply_updates, current_customers_table(spark, warehouse_dir), updates
            ),
        ],
    )
    publish(spark, warehouse_dir)
    return before_report.unionByName(_write_stage_report(spark, warehouse_dir, "after"))
