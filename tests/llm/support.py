"""Synthetic documents and helpers for computing expected results in the corpus tests."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "_key",
    "_record",
    "_salt",
    "root",
    "start",
    "size",
    "kept",
    "score",
    "a.b",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int, n_words: int, syllables: str = "ta ne ri so ku me an lo vi ed or ush"
) -> str:
    """Generate synthetic words with a compression ratio similar to that of real text."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(
    spark: SparkSession, texts: Sequence[str | None], sources=None
) -> DataFrame:
    """Create a DataFrame with one document per text and ids starting at 0."""
    sources = sources or ["web"] * len(texts)
    rows = [
        (i, text, "en", sources[i], len(text or "")) for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(3)


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, blank and very long texts, and duplicate rows and ids."""
    return [
        (1, generate_text(1, 90), "en", "web", 1),
        (1, generate_text(1, 90), "en", "web", 1),
        (2, generate_text(2, 80), None, None, None),
        (2, generate_text(3, 70), "en", "web", 1),
        (None, generate_text(4, 60), "en", "books", 1),
        (None, None, None, None, None),
        (5, None, "en", "web", 0),
        (6, "", "en", "web", 0),
        (7, " \t\n\v\f\r", "en", "web", 6),
        (8, generate_text(5, 60_000), "en", "books", 1),
    ]


def odd_documents(spark: SparkSession) -> DataFrame:
    """Return ``edge_case_rows`` as a DataFrame, with extra columns that test for name collisions."""
    extra_columns = [F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return (
        spark.createDataFrame(edge_case_rows(), DOCUMENTS_SCHEMA)
        .coalesce(3)
        .select("*", *extra_columns)
    )


def no_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], DOCUMENTS_SCHEMA).coalesce(1)


def read_sample_table(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def index_by_id(df: DataFrame) -> dict[int, Row]:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
