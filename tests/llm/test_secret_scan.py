import hashlib
import re

import pytest

from citydesk.llm import queries
from citydesk.llm.secret_scan import OwnershipSettings, redact_secrets, scan_secrets
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_documents,
    with_conflicting_columns,
)

# All credentials in this module are fake test values.
DUPLICATED_AWS_KEY = "AKIA" + "MADEUP0EXAMPLE01"
PRIVATE_TOKEN = "0f1e2d3c4b5a69788796a5b4"
GITHUB_TOKEN = "ghp_" + "madeUpForTheTest0123456789"


def find_reference_spans(text):
    assignment_regex = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", re.compile(assignment_regex, re.I | re.A), 2, 12),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
        ("hex", re.compile("[0-9a-f]+"), 0, 16),
    ]
    matches = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    )
    return [span for *_, span in matches]


def test_report_includes_all_pattern_matches(spark, tables_dir, tmp_path):
    texts = [row.text for row in load_sample_documents(spark, tables_dir)] + [
        None,
        f"\U0001f600é API_KEY': '{PRIVATE_TOKEN}' and {DUPLICATED_AWS_KEY}{DUPLICATED_AWS_KEY}",
        "token=short.token=0123456789abc password=token= abcdefghijklmnop",
        "toKen=abcdefghijklmnop ſecret=abcdefghijklmnop secret\t=abcdefghijklmnop",
        f"{DUPLICATED_AWS_KEY[:17]} {PRIVATE_TOKEN[:15]} {PRIVATE_TOKEN[:16]} {GITHUB_TOKEN}",
        generate_text(0, 50_000) + f" passwd:{PRIVATE_TOKEN}",
    ]
    documents(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = queries.secret_report(spark, str(tmp_path)).collect()
    assert len(result) == len(texts)
    for row in result:
        expected_spans = find_reference_spans(texts[row.doc_id])
        kinds = [span.partition(":")[0] for span in expected_spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [row.n_assign, row.n_access, row.n_hex] == [
            *map(kinds.count, ["assign", "access", "hex"])
        ]
        assert [
            span for span in row.spans.split(",") if span in expected_spans
        ] == expected_spans
        assert bool(row.spans) == bool(expected_spans)


def test_assignment_span_starts_at_name_and_is_classified_by_value(spark, tmp_path):
    texts = [f'\U0001f600 token = "{PRIVATE_TOKEN}"', f"Bearer token={PRIVATE_TOKEN}"]
    documents(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    quoted_row, nested_row = (
        queries.secret_report(spark, str(tmp_path)).sort("doc_id").collect()
    )
    assert (
        quoted_row.base_sha256 == hashlib.sha256(b"assign:2:35,hex:11:35").hexdigest()
    )
    assert quoted_row.spans == "assign:2:35,hex:11:35,live:11:35"
    assert nested_row.spans == "assign:7:37,bearer:7:37,live:7:37,hex:13:37,live:13:37"


def test_ownership_distinguishes_examples_from_live_credentials(spark, either_plan):
    rows = [
        (n, f"{n} {DUPLICATED_AWS_KEY} {GITHUB_TOKEN}", "en", f"owner{n % 3}")
        for n in range(6)
    ]
    rows += [(n, f"{n % 9} {PRIVATE_TOKEN}", "en", "owner0") for n in range(10, 70)]
    rows += [
        (70, "password=xxxxxxxxxxxxxxxx"),
        (71, f"Bearer {GITHUB_TOKEN}x", "en", None),
    ]
    rows += [
        (72, "db://me:w7Kq92mZp4@host", "en", owner)
        for owner in ("a", "b", "c", "c", "c")
    ]
    rows += [
        (
            73,
            f"-----BEGIN EC PRIVATE KEY-----\n{GITHUB_TOKEN[4:] * 2}\n-----END EC PRIVATE KEY",
        )
    ]
    findings = {
        row.doc_id: [
            (secret.kind, secret.repositories, secret.owners, secret.verdict)
            for secret in row.secrets
        ]
        for row in scan_secrets(documents(spark, rows)).collect()
    }
    assert findings[0] == [("access", 6, 3, "example")]
    assert findings[10] == [("hex", 60, 1, "live")]
    assert findings[70] == [("assign", 1, 1, "weak")]
    assert findings[71] == [("service", 1, 1, "live"), ("bearer", 1, 1, "live")]
    assert findings[72] == [("url_password", 3, 3, "live")]
    assert findings[73] == [("private_key", 1, 1, "live")]


def test_redaction_replaces_only_detected_secrets(spark):
    rows = [
        *make_edge_case_rows(),
        (1, f'\U0001f600 token = "{PRIVATE_TOKEN}xyz", {DUPLICATED_AWS_KEY}.'),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    redacted_df = redact_secrets(docs_df, OwnershipSettings(), length_column="n_chars")
    assert redacted_df.columns == docs_df.columns and redacted_df.count() == len(rows)
    [changed_row] = set(redacted_df.collect()) - set(docs_df.collect())
    assert changed_row.text == '\U0001f600 token = "[live secret]", [live secret].'
    assert changed_row.n_chars == len(changed_row.text)


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_handles_empty_and_edge_case_input(spark, rows):
    result = scan_secrets(with_conflicting_columns(documents(spark, rows))).collect()
    assert [(row.secrets, row.text_key) for row in result] == [([], "mine")] * len(rows)
