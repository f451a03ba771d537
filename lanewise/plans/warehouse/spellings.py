"""Detection of label spelling variants, which split report groups or fail to match filters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.functions import measures as m
from lanewise.functions.labels import normalize_label
from lanewise.sources.warehouse import read_orders

LABEL_COLUMNS = ("status", "carrier_id", "dest_region")


def label_variants(
    fact: DataFrame, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Map each label variant to its canonical spelling, with the affected orders and sales.

    Reports compare strings exactly, so an order marked ``entregado`` doesn't count as delivered.
    The canonical spelling is the most frequent of those that differ only in case, accents and
    leading or trailing spaces. The result can serve as a mapping table for the source system.
    """
    variant_totals = (
        fact.unpivot("sales_amount", list(columns), "column_name", "variant")
        .dropna(subset="variant")
        .groupBy("column_name", "variant")
        .agg(*m.build_measure_columns(m.total_orders, m.total_sales))
    )
    frequency_window = Window.partitionBy(
        "column_name", normalize_label("variant")
    ).orderBy(F.desc("total_orders"), "variant")
    return (
        variant_totals.withColumn(
            "usual_spelling", F.first("variant").over(frequency_window)
        )
        .where(F.col("variant") != F.col("usual_spelling"))
        .select(
            "column_name", "variant", "usual_spelling", "total_orders", "total_sales"
        )
    )


def run_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of statuses, carriers and regions, and count the affected orders."""
    return label_variants(read_orders(spark, data_dir))
