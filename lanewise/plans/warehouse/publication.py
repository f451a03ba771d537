"""Warehouse tables and KPI views as global temp views, shared by the application's sessions."""

from pyspark.sql import SparkSession

from lanewise.operators.star import Star
from lanewise.plans.dashboard.kpis import VIEWS
from lanewise.sources.warehouse import TABLE_FOLDERS, open_warehouse, get_calendar_range


def publish(spark: SparkSession, warehouse_dir: str) -> Star:
    """Point names such as ``global_temp.carrier_scorecard`` at the warehouse as it is now.

    They keep to these versions until the next call, so readers never see an update half done.
    """
    star = open_warehouse(spark, warehouse_dir)
    for table, view_name in TABLE_FOLDERS.items():
        getattr(star, table).createOrReplaceGlobalTempView(view_name)
    for view_name, build_view in VIEWS.items():
        build_view(star.fact, star.carriers).createOrReplaceGlobalTempView(view_name)
    return star


def read_published_star(spark: SparkSession) -> Star:
    """Read the most recently published star schema from the global temp views."""
    database = spark.conf.get("spark.sql.globalTempDatabase")
    tables = {
        table: spark.table(f"{database}.{view_name}")
        for table, view_name in TABLE_FOLDERS.items()
    }
    return Star(tables.__getitem__, get_calendar_range(tables["calendar"]))
