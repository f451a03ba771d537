"""Pipeline that turns raw documents into token ids for a training mix.

Each stage takes the session, the previous stage's output and the input directory. All but the last
preserve the input schema. See each operator's docstring for how it handles edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm.jobs import TRAINING_MIX
from lanewise.llm.minhash import MinMaxHash, drop_near_duplicates
from lanewise.llm.mixing import mix_sources
from lanewise.llm.quality import calibrate_rules, drop_low_quality
from lanewise.llm.secret_scan import redact_secrets
from lanewise.llm.sentence_pieces import decode_pieces, encode_pieces
from lanewise.sources.inputs import input_path
from lanewise.sources.scratch import materialize_and_release, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or incompressible."""
    return drop_low_quality(docs, calibrate_rules(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, using five-word shingles and an 80% similarity threshold."""
    return drop_near_duplicates(docs, MinMaxHash(shingle_words=5, threshold_percent=80))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping any documents."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target share, emitting each document zero, one or two times."""
    return mix_sources(docs, TRAINING_MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ids, their byte offsets and a flag for whether decoding round-trips exactly."""
    lossless = F.col("decoded") == F.coalesce("text", F.lit(""))
    return (
        decode_pieces(encode_pieces(docs))
        .withColumn("lossless", lossless)
        .drop("decoded")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("minhash_near_dedup", drop_copies),
    ("secret_scans", hide_secrets),
    ("source_mix", mix),
    ("sentence_pieces", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory."""
    (_, first_stage), *remaining_stages = STAGES
    docs = materialize(
        first_stage(spark, spark.read.parquet(input_path(sf_dir, "documents")), sf_dir)
    )
    for _, stage in remaining_stages:
        docs = materialize_and_release(docs, stage(spark, docs, sf_dir))
    return docs
