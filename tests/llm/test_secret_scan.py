"""Test the secret scan against a Python regex reference. All credentials here are fake."""

import hashlib
import random
import re

from lanewise.llm.jobs import run_secret_scan
from lanewise.llm.secret_scan import SecretScanConfig, find_secrets, redact_secrets
from tests.llm import support
from tests.llm.support import index_by_id, documents

KEYWORDS = "(password|passwd|secret|token|api_?key)"
BASE_SECRET_PATTERNS = [
    (
        "assign",
        re.compile(KEYWORDS + r"""["']? *[:=] *["']?([\w+/.=-]+)""", re.I | re.A),
        2,
        6,
    ),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
]


def reference_secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in BASE_SECRET_PATTERNS
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def redacted_plainly(text: str) -> str:
    characters = list(text)
    for _, start, end in reference_secret_spans(text):
        characters[start:end] = "\0" * (end - start)
    return re.sub("\0+", "[REDACTED]", "".join(characters))


def edge_case_texts() -> list[str]:
    parts = [
        "token",
        "API_key",
        "Passwd",
        "ſecret",
        "=",
        " : ",
        '"',
        "abc",
        "😀",
        "é\n",
        "AKIA",
    ]
    parts += [" ", "0123456789ab", "QWERTYUI", "token=", "x" * 500]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(150)]
    boundary_cases = [
        "a" * 23,
        "a" * 24,
        "AKIA" + "Z" * 15,
        "AKIA" + "Z" * 16,
        "token=token = abcdefgh",
    ]
    return [*texts, *boundary_cases, "😀 token=k3j4h5g6 " * 20_000]


def test_report_matches_regex_reference(spark, medium_dir):
    result = run_secret_scan(spark, medium_dir)
    rows = index_by_id(result)
    for doc in support.read_sample_table(medium_dir):
        spans = reference_secret_spans(doc["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == pattern_spec[0] for span in spans)
            for pattern_spec in BASE_SECRET_PATTERNS
        ]
        expected = (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
        assert tuple(rows[doc["doc_id"]])[1:6] == expected
    assert any(
        row.spans for row in rows.values()
    ) and "Python" not in support.get_executed_plan(result)


def test_offsets_are_in_code_points_and_rejected_matches_consume_input(spark):
    texts = edge_case_texts()
    rows = index_by_id(find_secrets(documents(spark, texts)))
    for i, text in enumerate(texts):
        assert [
            (s.kind, s.start, s.end) for s in rows[i].secrets
        ] == reference_secret_spans(text)


def test_redaction_replaces_only_secrets(spark):
    texts = edge_case_texts()
    rows = index_by_id(redact_secrets(documents(spark, texts)))
    for i, expected in enumerate(map(redacted_plainly, texts)):
        assert (rows[i].text, rows[i].n_chars) == (expected, len(expected))


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    example_token = "ghp_" + "Qw3rTy7Ui9" * 3
    live_token = "ghp_" + "Zx8cVb2Nm5" * 3
    rows = [
        (f"{example_token} secret=n0tS0Pr1vate", f"owner{i}", "docs") for i in range(5)
    ]
    rows += [(f"use {live_token}", "owner0", f"repo{i // 2}") for i in range(12)]
    rows += [("db://admin:changeme1@host db://admin:Tr0ub4dor@host", None, None)]
    schema = "doc_id long, text string, org string, repo string"
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], schema)
    findings = index_by_id(
        find_secrets(docs.coalesce(2), SecretScanConfig(owner="org", repository="repo"))
    )

    def get_verdicts(doc_id: int) -> list[tuple]:
        secrets = findings[doc_id].secrets
        return [(s.verdict, s.n_owners, s.n_repositories, s.reported) for s in secrets]

    assert get_verdicts(0) == [("example", 5, 5, False), ("example", 5, 5, True)]
    assert get_verdicts(5) == [("live", 1, 6, True)]
    assert get_verdicts(17) == [("placeholder", 1, 1, False), ("live", 1, 1, True)]


def test_edge_case_rows_are_scanned_independently(spark):
    docs = support.odd_documents(spark)
    docs_with_secrets = docs.selectExpr(
        "* except (text)", "concat(text, ' token=k3j4h5g6') text"
    )
    rows = find_secrets(docs_with_secrets).collect()
    assert len(rows) == len(support.edge_case_rows()) and {
        row.start for row in rows
    } == {"mine"}
    for row in rows:
        assert [
            (s.kind, s.start, s.end) for s in row.secrets
        ] == reference_secret_spans(row.text)
    assert sorted(redact_secrets(docs).collect(), key=str) == sorted(
        docs.collect(), key=str
    )
    assert find_secrets(support.no_documents(spark)).collect() == []
