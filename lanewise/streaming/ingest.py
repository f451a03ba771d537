"""Route each incoming record to the accepted or quarantine table, exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.arithmetic import money_sum, coalesce_zero
from lanewise.operators.cleaning import rejected_records, get_valid_records
from lanewise.sources.scratch import resolve_output_folder
from lanewise.streaming.feed import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_streams,
    read_input_stream,
)


def compute_control_totals(accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    """Count accepted and rejected records and sum accepted sales per received date."""
    records = accepted.select(
        "received_at", "sales_amount", F.lit(True).alias("ok")
    ).unionByName(
        rejected.select("received_at", F.lit(False).alias("ok")),
        allowMissingColumns=True,
    )
    return records.groupBy(
        F.col("received_at").cast("date").alias("received_date")
    ).agg(
        F.count_if("ok").alias("accepted_records"),
        F.count_if(~F.col("ok")).alias("rejected_records"),
        coalesce_zero(money_sum("sales_amount")).alias("accepted_sales"),
    )


def run_stream_staging_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Validate records as they arrive, and return daily control totals for the written output."""
    folder = f"{resolve_output_folder(spark, output_dir)}/live_ingest"
    records = read_input_stream(spark, data_dir, "staging_shipments", trigger)
    outputs = {
        "accepted": get_valid_records(records),
        "quarantine": rejected_records(records),
    }
    run_streams(
        {
            f"{folder}/checkpoint/{name}": df.writeStream.format("parquet").option(
                "path", f"{folder}/{name}"
            )
            for name, df in outputs.items()
        },
        trigger,
    )
    accepted, rejected = (
        spark.read.schema(df.schema).parquet(f"{folder}/{name}")
        for name, df in outputs.items()
    )
    return compute_control_totals(accepted, rejected)
