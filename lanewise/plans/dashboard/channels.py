"""Dashboard measures comparing the CSV-sourced sales channel with the main channel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.measures import HEADLINE_MEASURES
from lanewise.operators.cleaning import clean_orders
from lanewise.operators.evaluation import evaluate_measures
from lanewise.operators.fact import project_fact
from lanewise.operators.star import Star
from lanewise.plans.staging.csv_load import (
    parse_records,
    split_valid_and_malformed_lines,
)
from lanewise.sources.inputs import read_input
from lanewise.sources.warehouse import read_star


def measures_by_channel_carrier(star: Star, csv_lines: DataFrame) -> DataFrame:
    """Compute the fifteen headline measures per sales channel and carrier name.

    Valid CSV lines are cleaned with the staging rules, breaking ties by the lowest line ID. The
    two channels assign order IDs independently.
    """
    valid_records, _ = split_valid_and_malformed_lines(csv_lines)
    orders_by_channel = {
        "main": star.fact,
        "csv": clean_orders(parse_records(valid_records), "line_id"),
    }
    main_fact, csv_fact = (
        project_fact(orders, enriched=False).withColumn("channel", F.lit(channel))
        for channel, orders in orders_by_channel.items()
    )
    combined_star = star.with_fact(main_fact.unionByName(csv_fact))
    return evaluate_measures(
        combined_star, HEADLINE_MEASURES, ["channel", "carrier_name"]
    )


def run_measures_by_channel_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare carrier performance between the CSV and main sales channels."""
    csv_lines = read_input(spark, data_dir, "staging_csv_lines")
    return measures_by_channel_carrier(read_star(spark, data_dir), csv_lines)
