"""Test secret scanning against a Python regex reference implementation. All credentials are fake."""

import random
import re
from collections import Counter
from hashlib import sha256

from pyspark.sql.functions import lit

from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    edge_case_rows,
    with_conflicting_columns,
)
from timepoint.llm import queries
from timepoint.llm.secret_scan import OwnershipConfig, redact_secrets, scan_secrets

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
HEX = "0123456789abcdef01234567"


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def test_spans_match_regex_reference(spark):
    rng = random.Random(1)
    parts = [
        "token",
        "API_KEY",
        "paſsword",
        "=",
        ": ",
        '"',
        "AKIA",
        "Q7" * 8,
        HEX,
        "abc",
        "é😀",
        " ",
        "\n",
    ]
    rows = [(doc_id, "".join(rng.choices(parts, k=40))) for doc_id in range(300)]
    rows += [
        (300, "token=token: abcdefg"),
        (301, f"é {HEX} " * 20_000),
        rows[0],
        (None, rows[1][1]),
        *edge_case_rows(),
    ]
    scanned = scan_secrets(with_conflicting_columns(documents(spark, rows))).collect()
    actual = Counter(
        (row.doc_id, tuple(secret[:3] for secret in row.secrets)) for row in scanned
    )
    assert actual == Counter((row[0], reference_spans(row[1])) for row in rows)
    assert_columns_preserved(scanned)


def test_assignment_span_includes_keyword_and_value(spark):
    docs = documents(spark, [(1, f'é😀 Token = "{HEX}" secret=short')])
    spans = [secret[:3] for secret in scan_secrets(docs).first().secrets]
    assert spans == [("assign", 3, 36), ("hex", 12, 36)]


def test_value_is_classified_as_example_only_if_shared_by_many_owners(spark):
    tutorial = [
        (n, f"page {n}: token = tutorial-Key1", None, f"owner{n % 3}") for n in range(5)
    ]
    leaked = [
        (10 + n, f"file {n}: token = leaked-Key22", None, "owner0") for n in range(40)
    ]
    null_owner = [
        (60 + n, f"file {n}: token = nobodys-Key3", None, None) for n in range(5)
    ]
    rows = [*tutorial, *leaked, *null_owner, (70, "password: xxxxxxxx")]
    findings = {
        row.doc_id: row.secrets[0][3:]
        for row in scan_secrets(documents(spark, rows)).collect()
    }
    assert [findings[doc_id] for doc_id in (0, 10, 60, 70)] == [
        (5, 3, "example"),
        (40, 1, "live"),
        (5, 1, "live"),
        (1, 1, "placeholder"),
    ]


def test_repository_count_uses_configured_column(spark):
    docs = documents(
        spark,
        [(n, f"{n} secret=shared-Key4", None, f"owner{n % 3}") for n in range(12)],
    )
    scanned = scan_secrets(
        docs.withColumn("repo", lit("tools")), OwnershipConfig(repository="repo")
    )
    assert {row.secrets[0][3:] for row in scanned.collect()} == {(3, 3, "live")}


def test_redacts_only_live_credentials(spark):
    rows = [
        (n, f"page {n}: token = tutorial-Key1", None, f"owner{n}") for n in range(5)
    ]
    rows += [
        (5, f'é token="X{HEX}Y" and {HEX[::-1]}'),
        (6, f"{HEX}AKIA{'Q7' * 8} ü"),
        *edge_case_rows(),
    ]
    redacted = redact_secrets(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    expected_redactions = {
        5: 'é token="<SECRET>" and <SECRET>',
        6: "<SECRET><SECRET> ü",
    }
    assert Counter(row[:2] for row in redacted) == Counter(
        (row[0], expected_redactions.get(row[0], row[1])) for row in rows
    )
    assert_columns_preserved(redacted)


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(documents(spark, [])).collect() == []


def test_query_digests_match_reference_on_sample_data(spark, sample_dir):
    texts = dict(
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = queries.secret_findings(spark, sample_dir).collect()
    assert len(rows) == len(texts) and any(row.n_live for row in rows)
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind, *_ in REFERENCE_PATTERNS
        )
