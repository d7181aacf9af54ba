"""Queries that run each corpus operator on a full table and return one result row per input row."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citydesk.llm import secret_scan, sharding
from citydesk.llm.jaccard_join import JaccardJoin
from citydesk.llm.language_id import LanguageModel
from citydesk.llm.licenses import scan_licenses
from citydesk.llm.mixing import mix_sources, cyclic_weights
from citydesk.llm.piece_model import PieceModel
from citydesk.llm.quality import assess_quality
from citydesk.llm.rows import null_to_empty
from citydesk.llm.sentence_pieces import encode_pieces
from citydesk.llm.tables import read_corpus_table
from citydesk.llm.warc import WarcArchive, payload_digest, resolve_revisits
from citydesk.workspace import materialize, make_unique_path

SOURCE_WEIGHTS = (5, 2, 1)
SHARD_TREE = sharding.build_uniform_tree(regions=2, racks=2, shards=4)


def _documents(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    return read_corpus_table(spark, sf_dir, "documents").select(
        "doc_id", "text", *columns
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the word count sampled per document, with source weights cycling through 5, 2, 1."""
    mix_df = mix_sources(
        _documents(spark, sf_dir, "source"), cyclic_weights(SOURCE_WEIGHTS)
    )
    return mix_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def piece_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    encoded_df = encode_pieces(_documents(spark, sf_dir), PieceModel.load(spark))
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", n_tokens, "token_ids", "round_trip")


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with their terms and match positions."""
    scanned_df = scan_licenses(_documents(spark, sf_dir))
    return scanned_df.select("doc_id", "licenses", "license_terms", "license_matches")


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.9 on word trigrams."""
    return JaccardJoin(_documents(spark, sf_dir), width=3, threshold=0.9).components()


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report credentials per document, using the document as repository and its source as owner.

    ``spans`` lists each finding as both kind:start:end and verdict:start:end. ``base_sha256`` is
    the digest of the kind spans for rules that are reported regardless of verdict. Those cover the
    full match, so an assignment's span starts at its name; all other spans cover only the value.
    """
    secrets = F.col("secrets")
    kinds = [rule.kind for rule in secret_scan.RULES]
    base_kinds = [rule.kind for rule in secret_scan.RULES if rule.always_reported]

    def count_findings(field: str, value: str) -> Column:
        matching = F.filter(secrets, lambda finding: finding[field] == value)
        return F.size(matching).cast("long").alias(f"n_{value}")

    def build_span(label: Column, start: Column, end: Column, order: Column) -> Column:
        span = F.concat_ws(":", label, start, end)
        return F.struct(start.alias("at"), order.alias("n"), span.alias("span"))

    def to_kind_span(finding: Column) -> Column:
        start = F.when(finding.kind.isin(base_kinds), finding.match_start).otherwise(
            finding.start
        )
        return build_span(
            finding.kind,
            start,
            finding.end,
            F.array_position(F.lit(kinds), finding.kind),
        )

    def to_verdict_span(finding: Column) -> Column:
        return build_span(
            finding.verdict,
            finding.start,
            finding.end,
            F.lit(len(kinds) + 1).cast("long"),
        )

    base_findings = F.filter(secrets, lambda finding: finding.kind.isin(base_kinds))
    base_spans = F.sort_array(F.transform(base_findings, to_kind_span)).span
    span_structs = F.concat(
        F.transform(secrets, to_kind_span), F.transform(secrets, to_verdict_span)
    )
    spans = F.sort_array(span_structs).span
    return secret_scan.scan_secrets(_documents(spark, sf_dir, "source")).select(
        "doc_id",
        *[count_findings("kind", kind) for kind in base_kinds],
        F.sha2(F.array_join(base_spans, ","), 256).alias("base_sha256"),
        F.array_join(F.array_distinct(spans), ",").alias("spans"),
        count_findings("verdict", secret_scan.LIVE),
        count_findings("verdict", secret_scan.EXAMPLE),
    )


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules and isolation forest."""
    quality_df = assess_quality(
        _documents(spark, sf_dir), read_corpus_table(spark, sf_dir, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "anomaly_score"
    )


def shard_placement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's key-based placement in 16 shards and its shard after scaling to 17."""
    content = null_to_empty("text").cast("binary")
    grown_shard = sharding.shard_for_key(
        F.col("doc_id"), sharding.with_new_region(SHARD_TREE)
    )
    return sharding.assign_shards(_documents(spark, sf_dir), SHARD_TREE).select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        grown_shard.alias("grown_shard"),
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = _documents(spark, sf_dir, "lang").withColumn("held_out", held_out)
    model = LanguageModel.fit(docs.filter(~F.col("held_out")))
    predictions_df = model.identify(docs.drop("lang"))
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return payload sizes and digests."""
    archive = WarcArchive(spark, make_unique_path(spark, "warc"))
    archive.write(
        read_corpus_table(spark, sf_dir, "pages"), captured_at=datetime.now(UTC)
    )
    payload_columns = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": payload_digest(F.col("payload")),
    }
    metadata_df = archive.read().withColumns(payload_columns).drop("payload", "url")
    records_df = materialize(metadata_df, "warc-records")
    resolved_df = resolve_revisits(records_df, *payload_columns)
    return resolved_df.select("page_id", *payload_columns, "record_type", "refers_to")
