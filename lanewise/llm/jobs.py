"""Jobs that run the corpus operators on the full tables of an input directory.

Each job returns one row per document or vector. Large operator outputs are replaced by a hash, so
that two runs or two implementations are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm.embedding_dedup import PivotIndex, find_near_duplicate_vectors
from lanewise.llm.language_id import fit_language_model, identify_languages
from lanewise.llm.minhash import MinMaxHash, find_near_duplicates
from lanewise.llm.mixing import MixConfig, plan_mix
from lanewise.llm.quality import assess_quality, calibrate_rules
from lanewise.llm.secret_scan import SECRET_PATTERNS, find_secrets, with_redaction_edits
from lanewise.llm.sentence_pieces import decode_pieces, encode_pieces
from lanewise.llm.substring_dedup import remove_duplicate_substrings
from lanewise.llm.token_counts import apply_edits, count_tokens
from lanewise.llm.toxicity import fit_toxicity_model, score_toxicity
from lanewise.sources.inputs import input_path

TRAINING_MIX = MixConfig(weights=(3, 1, 2), budget=1.5, max_copies=2)


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate substrings of 200 bytes or more."""
    removed_bytes = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_duplicate_substrings(
        _read_documents(spark, data_dir), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans in each document, with counts by kind and verdict."""

    def filter_secrets(field: str, value: str | bool) -> Column:
        return F.filter("secrets", lambda secret: secret[field] == value)

    def count_secrets(field: str, value: str) -> Column:
        return F.size(filter_secrets(field, value)).cast("long").alias(f"n_{value}")

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    return find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            count_secrets("kind", pattern.name)
            for pattern in SECRET_PATTERNS
            if pattern.base
        ],
        F.sha2(format_spans(filter_secrets("base", True)), 256).alias("base_sha256"),
        format_spans(filter_secrets("reported", True)).alias("spans"),
        *[
            count_secrets("verdict", verdict)
            for verdict in ("live", "example", "placeholder")
        ],
    )


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a Jaccard similarity of at least 85%."""
    method = MinMaxHash(shingle_words=3, threshold_percent=85)
    clusters_df = find_near_duplicates(_read_documents(spark, data_dir), method)
    return clusters_df.select("doc_id", "n_shingles", "component_id", "kept")


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with one of five folds ``held_out`` from training."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _fold_id(5) == 0
    predictions_df = identify_languages(
        docs, fit_language_model(docs.where(~is_held_out))
    )
    return predictions_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("lang_spans").cast("long").alias("n_lang_spans"),
    )


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens before and after secret redaction, for budgeting a run."""
    token_counts_df = count_tokens(
        with_redaction_edits(_read_documents(spark, data_dir))
    )
    return apply_edits(
        token_counts_df.withColumn("n_tokens_before", F.col("n_tokens"))
    ).select(
        "doc_id",
        F.col("n_tokens_before").alias("n_tokens"),
        F.coalesce(F.array_size("edits"), F.lit(0)).cast("long").alias("n_edits"),
        F.col("n_tokens").alias("n_tokens_redacted"),
        "n_reencoded",
    )


def run_sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through the tokenizer and report the source bytes its pieces span."""
    return decode_pieces(encode_pieces(_read_documents(spark, data_dir))).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.element_at("offsets", -1) - F.col("offsets")[0])
        .cast("long")
        .alias("n_bytes_spanned"),
    )


def run_embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings connected by a cosine similarity of at least 0.95."""
    vectors = spark.read.parquet(input_path(data_dir, "embeddings"))
    clusters_df = find_near_duplicate_vectors(vectors, PivotIndex(threshold=0.95))
    return clusters_df.select("vec_id", "n_links", "component_id", "kept")


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with one of three folds ``held_out`` from training."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _fold_id(3) == 1
    train_labels_df = spark.read.parquet(input_path(data_dir, "labels")).where(
        ~is_held_out
    )
    scored_df = score_toxicity(
        docs, fit_toxicity_model(docs, train_labels_df), threshold=0.7
    )
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, and whether and why it is rejected."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    return assess_quality(docs, calibrate_rules(docs)).drop("text")


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix."""
    plan_df = plan_mix(_read_documents(spark, data_dir), TRAINING_MIX)
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "copies")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, "documents"))


def _fold_id(n_folds: int) -> Column:
    """Assign each document to one of ``n_folds`` folds by hashing its id. Null ids go to fold 0."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds, F.lit(0)
    )
