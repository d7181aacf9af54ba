"""Detect credentials and distinguish likely live secrets from widely copied examples.

Regex rules extract candidates. Each candidate's value is hashed, and the distinct repositories and
owners per hash are counted across the corpus. A value shared by many unrelated owners is classified
as an example; a high-entropy value with few owners is classified as live. Only hashes and positions
are shuffled or stored, never the values.
"""

import hashlib
import math
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citydesk.functions.columns import named
from citydesk.llm.arrays import text_udf
from citydesk.llm.rows import text_digest, unpack_row, pack_row
from citydesk.operators.joins import LookupTable, skew_join
from citydesk.workspace import materialize


class Rule(NamedTuple):
    kind: str
    pattern: str  # the single capture group matches the secret value
    min_length: int
    always_reported: (
        bool  # if False, reported only when the value is classified as live
    )


RULES = (
    Rule(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        True,
    ),
    Rule("access", r"(AKIA[A-Z0-9]+)", 18, True),
    Rule("hex", r"([0-9a-f]{16,})", 16, True),
    # Token prefixes used by well-known services.
    Rule(
        "service",
        r"\b((?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[A-Za-z0-9_-]+)",
        20,
        False,
    ),
    Rule("bearer", r"(?i)\bbearer +([A-Za-z0-9+/_.=~-]+)", 20, False),
    Rule("url_password", r"://[^\s/:@]+:([^\s/@]+)@", 8, False),
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]+)-----END",
        40,
        False,
    ),
)

LIVE, EXAMPLE, WEAK = "live", "example", "weak"

_CANDIDATE_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "rule": pa.int32(),
        "end": pa.int32(),
        "match_start": pa.int32(),
        "value_hash": pa.binary(),
        "entropy": pa.float64(),
    }
)
_CANDIDATES_DDL = (
    "array<struct<start: int, rule: int, end: int, match_start: int, "
    "value_hash: binary, entropy: double>>"
)


@dataclass(frozen=True)
class OwnershipSettings:
    """Provenance column names and the thresholds used to classify secrets."""

    repository: str = "doc_id"
    owner: str = "source"
    example_repositories: int = 5
    example_owners: int = 3
    live_entropy: float = 2.5  # minimum entropy of a live secret, in bits per character


def scan_secrets(
    docs: DataFrame, ownership: OwnershipSettings = OwnershipSettings()
) -> DataFrame:
    """Add a ``secrets`` array of findings in ``text``, sorted by start, then :data:`RULES` order.

    Each finding has a kind, the value's start and end (code point offsets, end exclusive), the
    number of repositories and owners with that value, and a verdict: ``example`` if widely copied,
    otherwise ``live`` for high entropy and ``weak`` for low. ``match_start`` is the start of the
    full match, such as the name in an assignment. Matches of the same kind are leftmost and
    non-overlapping; matches of different kinds may overlap.

    Texts are never truncated, and null or empty texts have no findings. Null owners count as one
    owner, and an owner's null repositories as one repository. Duplicate rows get identical findings
    and do not inflate the counts. Empty input gives empty output. All other columns are preserved
    regardless of name, except that an existing ``secrets`` column is replaced.
    """
    scanned_df = docs.select(
        "text",
        named(ownership.repository).alias("repository"),
        named(ownership.owner).alias("owner"),
        text_udf(_find_candidates, _CANDIDATES_DDL)
        .asNondeterministic()("text")
        .alias("found"),
    )
    matched_df = scanned_df.filter(F.size("found") > 0).withColumn(
        "text_key", text_digest("text")
    )
    candidates_df = materialize(
        matched_df.select("text_key", "repository", "owner", F.inline("found")),
        "secret-candidates",
    )
    occurrences_df = candidates_df.drop("repository", "owner").distinct()
    enriched_df = skew_join(
        occurrences_df, _holders(candidates_df), ["value_hash"], "inner"
    )
    findings_lookup = LookupTable(
        _findings_per_text(enriched_df, ownership), ["text_key"], measure=True
    )
    joined_df = findings_lookup.join(
        docs.select(pack_row(docs), text_digest("text").alias("text_key"))
    )
    return unpack_row(
        joined_df.withColumn("secrets", F.coalesce("secrets", F.array())), "secrets"
    )


def _holders(candidates_df: DataFrame) -> DataFrame:
    """Count the distinct repositories and owners for each value hash.

    Aggregates in two stages to avoid skew from common values or large owners.
    """
    per_owner_df = (
        candidates_df.select("value_hash", "owner", "repository")
        .distinct()
        .groupBy("value_hash", "owner")
        .count()
    )
    return per_owner_df.groupBy("value_hash").agg(
        F.sum("count").alias("repositories"), F.count("*").alias("owners")
    )


def _findings_per_text(
    enriched_df: DataFrame, ownership: OwnershipSettings
) -> DataFrame:
    is_example = (F.col("owners") >= ownership.example_owners) & (
        F.col("repositories") >= ownership.example_repositories
    )
    is_high_entropy = F.col("entropy") >= ownership.live_entropy
    verdict = F.when(is_example, EXAMPLE).when(is_high_entropy, LIVE).otherwise(WEAK)
    always_reported_ids = [
        rule_id for rule_id, rule in enumerate(RULES) if rule.always_reported
    ]
    kind = F.lit([rule.kind for rule in RULES])[F.col("rule")]
    finding = F.struct(
        kind.alias("kind"),
        "start",
        "end",
        "repositories",
        "owners",
        verdict.alias("verdict"),
        "match_start",
    )
    sorted_findings = F.sort_array(
        F.collect_list(F.struct("start", "rule", finding.alias("finding")))
    )
    return (
        enriched_df.filter(F.col("rule").isin(always_reported_ids) | (verdict == LIVE))
        .groupBy("text_key")
        .agg(sorted_findings.finding.alias("secrets"))
    )


def _find_candidates(texts: pa.Array) -> pa.Array:
    candidates = [[] for _ in range(len(texts))]
    for rule_id, rule in enumerate(RULES):
        pattern = re.compile(rule.pattern, re.ASCII)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, rule.pattern)
        ).to_pylist():
            for match in pattern.finditer(texts[row].as_py()):
                if len(value := match[1]) >= rule.min_length:
                    value_hash = hashlib.sha256(value.encode()).digest()
                    match_fields = match.start(1), rule_id, match.end(1), match.start()
                    candidates[row].append((*match_fields, value_hash, _entropy(value)))
    return pa.array(candidates, pa.list_(_CANDIDATE_TYPE))


def _entropy(value: str) -> float:
    probabilities = [count / len(value) for count in Counter(value).values()]
    return -sum(p * math.log2(p) for p in probabilities)


def redact_secrets(
    docs: DataFrame,
    ownership: OwnershipSettings = OwnershipSettings(),
    length_column: str | None = None,
) -> DataFrame:
    """Replace each :func:`scan_secrets` finding with a placeholder such as ``[live secret]``.

    Overlapping findings share the first finding's placeholder. For redacted texts,
    ``length_column`` is updated to the new length in code points. All rows and all other values
    are preserved, including null texts and any existing ``secrets`` column.
    """
    input_columns = dict.fromkeys(["text", ownership.repository, ownership.owner])
    scanned_df = scan_secrets(
        docs.select(pack_row(docs, without=["text"]), *map(named, input_columns)),
        ownership,
    )
    has_secrets = F.size("secrets") > 0
    redacted_text = F.arrow_udf(_redact, "string")(
        F.when(has_secrets, F.col("text")), "secrets"
    )
    redacted_df = scanned_df.withColumn("text", F.coalesce(redacted_text, "text"))
    columns = {
        name: F.col("text") if name == "text" else F.col("row")[name]
        for name in docs.columns
    }
    if length_column in columns:
        length = F.length("text").cast(docs.schema[length_column].dataType)
        columns[length_column] = F.when(has_secrets, length).otherwise(
            columns[length_column]
        )
    return redacted_df.select(*[column.alias(name) for name, column in columns.items()])


def _redact(texts: pa.Array, secrets: pa.Array) -> pa.Array:
    def redact(text: str, findings: list[dict]) -> str:
        parts, cursor = [], 0
        for finding in findings:
            if finding["start"] >= cursor:
                parts += [
                    text[cursor : finding["start"]],
                    f"[{finding['verdict']} secret]",
                ]
            cursor = max(cursor, finding["end"])
        return "".join([*parts, text[cursor:]])

    rows = zip(texts.to_pylist(), secrets.to_pylist())
    return pa.array(
        [text and redact(text, findings) for text, findings in rows], pa.string()
    )
