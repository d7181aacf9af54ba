import zlib

import numpy as np
import pytest

from citydesk.llm import queries
from citydesk.llm.language_id import LanguageModel, TrainingSettings
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_documents,
    with_conflicting_columns,
)

FAST_TRAINING_SETTINGS = TrainingSettings(rows_per_language=40, steps=4_000)
LABELLED_ROWS = [
    (n, generate_text(n, 3 + n % 60, lang), lang, "web")
    for n, lang in enumerate(["en"] * 300 + ["de"] * 60 + ["fr"] * 20)
]


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(
        with_conflicting_columns(
            documents(spark, LABELLED_ROWS + make_edge_case_rows())
        ),
        FAST_TRAINING_SETTINGS,
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, tables_dir):
    ground_truth = {row.doc_id: row for row in load_sample_documents(spark, tables_dir)}
    result = queries.language_predictions(spark, tables_dir).collect()
    assert {row.doc_id: row.held_out for row in result} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in ground_truth
    }
    held_out = [row for row in result if row.held_out]
    accuracy = np.mean(
        [row.lang_pred == ground_truth[row.doc_id].lang for row in held_out]
    )
    assert accuracy >= 0.97
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.03)
    assert not any(
        row.rejected
        for row in result
        if len(ground_truth[row.doc_id].text.split()) >= 50
    )


def test_identifies_unseen_texts_and_rejects_unknown_languages(spark, model):
    rows = [
        (n, generate_text(-n, 12, lang).upper(), lang, "web")
        for n, lang in enumerate([*SYLLABLES] * 10)
    ]
    rows += [
        (100, "ข้อความภาษาไทยที่ไม่เคยเห็น " * 9, None, "web"),
        (101, "это другой язык " * 9, None, "web"),
    ]
    for row in model.identify(documents(spark, rows)).collect():
        assert row.lang_pred in model.languages and 0 < row.score <= 1
        assert (
            row.rejected
            if row.lang is None
            else (
                row.lang_pred,
                row.rejected,
            )
            == (row.lang, False)
        )


def test_training_is_independent_of_row_order(spark, model):
    retrained = LanguageModel.fit(
        documents(spark, (LABELLED_ROWS + make_edge_case_rows())[::-1]).repartition(3),
        FAST_TRAINING_SETTINGS,
    )
    assert np.array_equal(retrained.embeddings, model.embeddings)
    assert (retrained.temperature, retrained.threshold) == (
        model.temperature,
        model.threshold,
    )


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    loaded = LanguageModel.load(spark, f"{tmp_path}/model")
    docs = documents(spark, LABELLED_ROWS[::20])
    assert loaded.identify(docs).collect() == model.identify(docs).collect()
    assert loaded.threshold == model.threshold


def test_handles_edge_case_rows(spark, model):
    rows = [*make_edge_case_rows(), (1, "12 + 34 = 46 \U0001f600")]
    docs = with_conflicting_columns(documents(spark, rows))
    result = model.identify(docs).collect()
    assert len(result) == len(rows)
    undetermined = {
        (r.doc_id, r.score, r.rejected) for r in result if r.lang_pred == "und"
    }
    assert undetermined == {(doc_id, 0.0, True) for doc_id in (1, 9001, 9002, 9003)}
    accepted = model.accepted(docs).collect()
    assert set(accepted) <= set(docs.collect())
    assert [row.doc_id for row in accepted] == [
        row.doc_id for row in result if not row.rejected
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, "words", None, "web"), (2, None, "en", "web")]]
)
def test_without_labels_rejects_only_texts_with_no_letters(spark, rows):
    docs = documents(spark, rows)
    result = LanguageModel.fit(docs).identify(docs).collect()
    assert [(r.lang_pred, r.score, r.rejected) for r in result] == [
        ("und", 0.0, not row[1]) for row in rows
    ]


def test_single_language_model_predicts_with_full_confidence(spark):
    docs = documents(spark, [(1, "one"), (2, "zwei", None, "web")])
    result = LanguageModel.fit(docs, FAST_TRAINING_SETTINGS).identify(docs).collect()
    assert [(row.lang_pred, row.score, row.rejected) for row in result] == [
        ("en", 1.0, False)
    ] * 2


def test_learns_language_with_only_duplicate_texts(spark):
    duplicates = [
        (n, generate_text("copied", 80, "de"), "de", "web") for n in range(1_000, 4_000)
    ]
    model = LanguageModel.fit(
        documents(spark, LABELLED_ROWS[:50] + duplicates), FAST_TRAINING_SETTINGS
    )
    assert model.languages == ("de", "en")
