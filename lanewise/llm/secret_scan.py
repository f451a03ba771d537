"""Finding credentials, and telling leaked ones from examples by who holds them.

A string that turns up under many owners was copied from documentation or a template. One that a
single owner holds, in however many repositories, and that looks random, is probably live. All of
this is DataFrame code. Only hashes of the candidates are shuffled or stored.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.llm.common.rows import join_results, row_key, unique_column_name
from lanewise.llm.common.salting import with_group_aggregates
from lanewise.sources.scratch import materialize


class SecretPattern(NamedTuple):
    """A shape of credential. The ``group`` of a match is its value; short values don't count.

    Matches of a ``base`` kind are always reported, and others only if they seem live.
    """

    name: str
    pattern: str
    group: int = 0
    min_length: int = 0
    base: bool = False


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# The documented prefixes of tokens for code hosting, chat, payments and cloud services.
_TOKEN_PREFIXES = "gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza"
_PRIVATE_KEY_MARKER = r"[A-Z ]{0,20}PRIVATE KEY-----"

SECRET_PATTERNS = (
    SecretPattern("assign", _ASSIGNMENT_PATTERN, group=2, min_length=6, base=True),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}", base=True),
    SecretPattern("hex", r"[0-9a-f]{24,}", base=True),
    SecretPattern("service_token", rf"(?<![\w-])(?:{_TOKEN_PREFIXES})[\w-]{{20,}}"),
    SecretPattern("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretPattern("bearer", r"Bearer +([\w.~+/=-]{20,})", group=1),
    SecretPattern("url_password", r"://[^\s:/@]+:([^\s:/@]+)@", group=1, min_length=6),
    SecretPattern(
        "private_key",
        rf"-----BEGIN {_PRIVATE_KEY_MARKER}([A-Za-z0-9+/=\s]+)-----END {_PRIVATE_KEY_MARKER}",
        group=1,
    ),
)

# What people write in place of a credential: stock words, runs and template variables.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|changeme|your[_-]|x{6}|123456|^[$<{%]"
)
_MIN_DISTINCT_CHARACTERS = 6
_CHUNK_CHARACTERS = 512

REDACTED = "[REDACTED]"


@dataclass(frozen=True)
class SecretScanConfig:
    """What to look for, and which columns say who holds a document.

    A value is a widely copied example once it has ``example_owners`` distinct owners and
    ``example_repositories`` distinct repositories. By default each document is a repository.
    """

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 3
    example_repositories: int = 5
    kinds: Sequence[SecretPattern] = SECRET_PATTERNS


def find_secrets(
    docs: DataFrame, scan: SecretScanConfig = SecretScanConfig()
) -> DataFrame:
    """Add to each document its ``secrets``: the leftmost matches of each kind that don't overlap.

    Each has ``start`` and exclusive ``end`` of the whole match in code points, ``kind``, the
    SHA-256 ``fingerprint`` of its value, the ``n_owners`` and ``n_repositories`` that hold that
    value, a ``verdict`` (example, placeholder or live), and whether it is ``base`` and
    ``reported``. They are sorted by start, with ties in the order of the kinds.

    Texts of any length are searched whole, and a null or empty one has an empty list. Null is an
    owner or repository like any other. Repeated rows get equal results and add to no count. An
    empty table gives no rows, and an input column ``secrets`` is replaced.
    """
    findings = _classify_candidates(docs, scan)
    listed = F.sort_array(F.collect_set(F.struct(findings.drop("key").columns)))
    found = join_results(
        docs, row_key(), findings.groupBy("key").agg(listed.alias("secrets"))
    )
    return found.withColumn("secrets", F.coalesce("secrets", F.array()))


def with_redaction_edits(
    docs: DataFrame,
    scan: SecretScanConfig = SecretScanConfig(),
    marker: str = REDACTED,
    name: str = "edits",
) -> DataFrame:
    """Add the edits that hide each document's reported secrets, or null if it has none.

    An edit has ``start``, ``end`` and the ``replacement``. Secrets that overlap or touch make one.
    """
    spans = (
        _classify_candidates(docs, scan).where("reported").select("key", "start", "end")
    )
    in_order = Window.partitionBy("key").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    edit = F.struct(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.lit(marker).alias("replacement"),
    )
    edits = (
        spans.withColumn("opens", F.col("start") > F.coalesce(reached, F.lit(-1)))
        .withColumn("run", F.count_if("opens").over(in_order))
        .groupBy("key", "run")
        .agg(edit.alias("edit"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("edit")).alias(name))
    )
    return join_results(docs, row_key(), edits)


def redact_secrets(
    docs: DataFrame, scan: SecretScanConfig = SecretScanConfig(), marker: str = REDACTED
) -> DataFrame:
    """All rows of ``docs``, with ``marker`` in place of each reported secret.

    If there is a column ``n_chars``, it follows the texts that change. Nothing else is touched.
    """
    name = unique_column_name(docs, "_edits")
    edits = F.col(name)
    text = F.when(edits.isNull(), F.col("text")).otherwise(
        _apply_redactions(F.col("text"), edits, marker)
    )
    redacted = with_redaction_edits(docs, scan, marker, name).withColumn("text", text)
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(edits.isNull(), F.col("n_chars")).otherwise(length)
        redacted = redacted.withColumn("n_chars", n_chars)
    return redacted.drop(name)


def _classify_candidates(docs: DataFrame, scan: SecretScanConfig) -> DataFrame:
    """Every candidate, judged by how many owners and repositories in the corpus hold its value."""
    counted = with_group_aggregates(
        materialize(_extract_candidates(docs, scan)),
        ["fingerprint"],
        n_owners=F.count_distinct(F.struct("owner")),
        n_repositories=F.count_distinct(F.struct("owner", "repository")),
    )
    widely_copied = (F.col("n_owners") >= scan.example_owners) & (
        F.col("n_repositories") >= scan.example_repositories
    )
    by_looks = F.when(F.col("random"), "live").otherwise("placeholder")
    verdict = F.when(widely_copied, "example").otherwise(by_looks)
    base = _select_by_kind([F.lit(kind.base) for kind in scan.kinds])
    return counted.select(
        "key",
        "start",
        "kind_number",
        "end",
        _select_by_kind([F.lit(kind.name) for kind in scan.kinds]).alias("kind"),
        "fingerprint",
        "n_owners",
        "n_repositories",
        verdict.alias("verdict"),
        base.alias("base"),
        (base | (verdict == "live")).alias("reported"),
    )


def _extract_candidates(docs: DataFrame, scan: SecretScanConfig) -> DataFrame:
    """The matches of all kinds with their positions.

    No built-in function gives the positions of all matches. But splitting a text at a pattern
    gives the gaps between its matches, and the running length of both is where each match ends.
    """
    holder = ["key", "owner", "repository"]
    matches = [
        F.regexp_extract_all("text", F.lit(kind.pattern), 0) for kind in scan.kinds
    ]
    gaps = _select_by_kind([F.split("text", kind.pattern) for kind in scan.kinds])
    match = F.col("pair.matches")
    value = F.col("value")
    values = [F.regexp_extract(match, kind.pattern, kind.group) for kind in scan.kinds]
    min_length = _select_by_kind([F.lit(kind.min_length) for kind in scan.kinds])
    varied = F.size(F.array_distinct(F.split(value, ""))) >= _MIN_DISTINCT_CHARACTERS
    in_order = Window.partitionBy(*holder, "kind_number").orderBy("number")
    return (
        docs.select(row_key(), scan.owner, scan.repository, "text")
        .toDF(*holder, "text")
        .select("*", F.posexplode(F.array(*matches)).alias("kind_number", "matches"))
        .where(F.size("matches") > 0)
        .withColumn("gaps", F.slice(F.transform(gaps, F.length), 1, F.size("matches")))
        .select(
            "*", F.posexplode(F.arrays_zip("matches", "gaps")).alias("number", "pair")
        )
        .withColumn("value", _select_by_kind(values))
        .select(
            *holder,
            "kind_number",
            "number",
            F.col("pair.gaps").alias("gap"),
            F.length(match).alias("length"),
            F.when(F.length(value) >= min_length, F.sha2(value, 256)).alias(
                "fingerprint"
            ),
            (varied & ~value.rlike(_PLACEHOLDER_PATTERN)).alias("random"),
        )
        .distinct()
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(in_order))
        .withColumn("start", F.col("end") - F.col("length"))
        .where(F.col("fingerprint").isNotNull())
        .drop("number", "gap", "length")
    )


def _select_by_kind(choices: Sequence[Column]) -> Column:
    """The one of ``choices`` that belongs to a row's kind. The others aren't evaluated."""
    return F.coalesce(
        *[F.when(F.col("kind_number") == i, own) for i, own in enumerate(choices)]
    )


def _apply_redactions(text: Column, edits: Column, marker: str) -> Column:
    """What lies between the sorted ``edits``, joined by ``marker``.

    A substring costs time in proportion to its offset. So the text is cut into chunks once, and
    each piece is taken from the chunks it lies in.
    """
    starts = F.array_prepend(edits["end"], 0)
    ends = F.array_append(edits["start"], F.length(text).cast("long"))

    def piece(chunks: Column, start: Column, end: Column) -> Column:
        first, last = (
            F.floor(at / _CHUNK_CHARACTERS).cast("int") for at in (start, end)
        )
        around = F.array_join(
            F.transform(F.sequence(first, last), lambda i: F.get(chunks, i)), ""
        )
        return around.substr(
            (start % _CHUNK_CHARACTERS + 1).cast("int"), (end - start).cast("int")
        )

    def pieces(chunks: Column) -> Column:
        return F.zip_with(starts, ends, lambda start, end: piece(chunks, start, end))

    chunked = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_CHARACTERS}}}"), 0)
    return F.array_join(F.transform(F.array(chunked), pieces)[0], marker)
