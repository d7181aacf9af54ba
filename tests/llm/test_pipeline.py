from collections import Counter

import pytest

import corpus_pipeline
from citydesk.llm.piece_model import PieceModel
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

# Fake credential for testing.
TOKEN = "token=0f1e2d3c4b5a69788796a5b4"


def test_stages_transform_documents_end_to_end(spark, tmp_path):
    clean_rows = [
        (n, generate_text(n, 80, ("en", "de")[n % 2]), ("en", "de")[n % 2], f"s{n % 3}")
        for n in range(60)
    ]
    dirty_rows = [
        (100, "12 34 56", "en", "s0"),
        (101, clean_rows[0][1] + " and more", "en", "s0"),
        (102, f"{generate_text('secret', 50)} {TOKEN}", "en", "s0"),
    ]
    docs = with_conflicting_columns(
        documents(spark, clean_rows + dirty_rows + make_edge_case_rows())
    )
    input_dtypes, outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        outputs[name] = docs.collect()
    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in outputs.items()
    }

    assert not {100, 9001, 9002, 9003} & {*id_counts["language_id"]}
    assert id_counts["language_id"] - id_counts["jaccard_join"] == {101: 1, 9007: 2}
    assert id_counts["secret_scan"] == id_counts["jaccard_join"] >= Counter(range(60))
    [redacted_row] = set(outputs["secret_scan"]) - set(outputs["jaccard_join"])
    assert redacted_row.text.endswith("token=[live secret]")
    assert (
        id_counts["sentencepiece"] == id_counts["source_mix"]
        and max(id_counts["source_mix"].values()) == 3
    )
    texts = {row.doc_id: row.text for row in outputs["secret_scan"]}
    encode = PieceModel.load(spark).processor.encode
    assert all(
        row.token_ids == encode(texts[row.doc_id]) for row in outputs["sentencepiece"]
    )


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", [9001, 9002, 9003]),
        ("jaccard_join", [9007, 9007]),
        ("secret_scan", []),
        ("source_mix", [9001, 9002, 9003]),
        ("sentencepiece", []),
    ],
)
def test_each_stage_drops_only_expected_edge_case_rows(spark, tmp_path, name, dropped):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows()).replace(0, None, "n_chars")
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path)).collect()
    input_counts = Counter(row[0] for row in make_edge_case_rows())
    output_counts = Counter(row.doc_id for row in result)
    assert input_counts - output_counts == Counter(dropped)
    assert all(
        row[column] == "mine" for row in result for column in CONFLICTING_COLUMNS
    )


def test_each_stage_releases_freed_memory(spark, tmp_path, monkeypatch):
    release_calls = []
    monkeypatch.setattr(corpus_pipeline, "release_freed_memory", release_calls.append)
    docs = documents(spark, [(1, generate_text(1, 30))])
    for n_completed, (_, stage) in enumerate(corpus_pipeline.STAGES, 1):
        assert stage(spark, docs, str(tmp_path)).count() == 1
        assert release_calls == [spark] * n_completed


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None, None)]], ids=["empty", "nulls"]
)
def test_empty_or_null_input_yields_empty_output(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "token_ids",
        "round_trip",
        "n_tokens",
    ]
    assert result.collect() == []
