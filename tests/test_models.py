"""Test scoring against brute-force implementations and evaluate trained models on holdout data."""

import math
import random
from statistics import fmean, median

import numpy as np
import onnxruntime
import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from citydesk.jobs import training
from citydesk.models.classifier import Classifier
from citydesk.models.evaluation import micro_f1
from citydesk.models.neural import NeuralModel
from citydesk.models.response_time import (
    ResponseTimeModel,
    mean_log_error,
    open_tickets,
    rank_by_urgency,
)
from citydesk.models.terms import TermModel
from citydesk.models.training import fit_term_model
from citydesk.models.urgency import predict_open_ticket_ratings, staff_ratings
from citydesk.operators.resolution import compute_response_times
from citydesk.operators.vocabulary import Vocabulary
from citydesk.plans import prediction, shared_sql
from citydesk.schemas import COMPLAINT_EXPORT, COMPLAINT_STORE, MODEL_TERMS
from citydesk.sources.tables import read_table, read_tables
from tests.support import (
    assert_same_rows,
    at,
    complaint,
    database,
    make_export_row,
    frame,
    collect_rows,
    collect_sorted_values,
    write_tables,
)


def make_texts_df(spark, texts):
    return frame(spark, "complaint string", [(text,) for text in texts])


def test_term_logits_match_nested_loop(spark, either_plan):
    rng = random.Random(8)
    terms = ["", "a", "aa", "aก", "ก🙏", "A", " a\n"]
    weights = [(n, term, rng.randint(-8, 8) / 4) for n in (0, 7) for term in terms]
    weights.append((3, "the end", 1.0))
    texts = ["".join(rng.choices("aก🙏 \n", k=rng.randrange(9))) for _ in range(200)]
    texts += [None, "x" * 50_000 + "the end"]
    model = TermModel(frame(spark, MODEL_TERMS, weights))
    scored_df = model.score(make_texts_df(spark, texts), "complaint")

    def compute_logit(output_idx, text):
        return sum(
            weight
            for n, term, weight in weights
            if n == output_idx and term in (text or "")
        )

    assert_same_rows(
        scored_df,
        [(text, [compute_logit(n, text) for n in (0, 3, 7)]) for text in texts],
    )
    assert_same_rows(
        model.predict(make_texts_df(spark, texts), "complaint", 0.5),
        [
            (text, [n for n in (0, 3, 7) if compute_logit(n, text) >= 0])
            for text in texts
        ],
    )


def test_term_model_supports_many_outputs(spark, either_plan):
    weights = [
        (n, term, 1.0 if term else -1.0)
        for n in range(12_000)
        for term in ("", f"<{n}>")
    ]
    model = TermModel(frame(spark, MODEL_TERMS, weights))
    texts_df = make_texts_df(spark, ["<11999><3>"])
    assert collect_sorted_values(
        model.predict(texts_df, "complaint", 0.5), "predicted_idx"
    ) == [[3, 11_999]]
    assert sum(model.score(texts_df, "complaint").first().logits) == 2 - 12_000


@pytest.mark.parametrize("weights, logits", [([], []), ([(0, "", 1.5)], [1.5])])
def test_models_without_terms(spark, weights, logits):
    model = TermModel(frame(spark, MODEL_TERMS, weights))
    scored_df = model.score(make_texts_df(spark, ["a"]), "complaint")
    assert collect_rows(scored_df) == [("a", logits)]


def test_unlabelled_output_appears_only_in_category_indices(spark):
    model = TermModel(
        frame(spark, MODEL_TERMS, [(0, "", -1.0), (2, "x", 0.0), (5, "", 1.0)])
    )
    classifier = Classifier(model, Vocabulary.of(spark, ["a", "b", "c"]))
    assert collect_rows(classifier.categorize(make_texts_df(spark, "x"))) == [
        ("x", ["c"], [2.0, 5.0])
    ]


def test_neural_scores_match_unbatched_inference_on_full_text(
    spark, tables_dir, tmp_path
):
    _, tokenizer_json, onnx_bytes = model_row = read_table(
        spark, tables_dir, "neural_model"
    ).first()
    texts = collect_sorted_values(
        read_table(spark, tables_dir, "untagged_queue"), "complaint"
    )
    texts += ["", " ".join(texts[:200])]
    input_dir = write_tables(
        tmp_path,
        neural_model=[(-1, "outdated", b""), tuple(model_row)],
        untagged_queue=[
            complaint(f"{n}", complaint=text) for n, text in enumerate(texts)
        ],
    )
    tokenizer = Tokenizer.from_str(tokenizer_json)
    session = onnxruntime.InferenceSession(bytes(onnx_bytes))
    scored_rows = collect_rows(prediction.score_text_neural(spark, input_dir))
    assert len(scored_rows) == len(texts)
    for ticket_id, logits, predicted in scored_rows:
        input_ids = np.array([tokenizer.encode(texts[int(ticket_id)]).ids])
        [expected_logits] = session.run(
            None, {"input_ids": input_ids, "attention_mask": np.ones_like(input_ids)}
        )[0]
        assert (logits, predicted) == (
            expected_logits.tolist(),
            np.flatnonzero(expected_logits >= 0).tolist(),
        )


def test_neural_model_loads_from_onnx_and_tokenizer_files(spark, tables_dir, tmp_path):
    models_df, queue_df = read_tables(
        spark, tables_dir, "neural_model", "untagged_queue"
    )
    (tmp_path / "model.onnx").write_bytes(models_df.first().network)
    (tmp_path / "tokenizer.json").write_text(models_df.first().tokenizer, "utf-8")
    model = NeuralModel.from_files(
        spark, f"{tmp_path}/model.onnx", f"{tmp_path}/tokenizer.json"
    )
    predictions_df = Classifier(model, Vocabulary.of(spark, [])).predict(queue_df)
    expected_df = prediction.score_text_neural(spark, tables_dir).drop("logits")
    assert_same_rows(predictions_df.select(expected_df.columns), expected_df)


def generate_labelled_texts(rng, labels):
    """Generate synthetic complaints with a label-specific keyword surrounded by random noise."""

    def generate_noise():
        return "".join(rng.choices("กขคงจฉชซ", k=rng.randrange(20)))

    keywords = {
        label: "".join(random.Random(label).choices("abcdefghijkl", k=30))
        for label in labels
    }
    return [
        complaint(
            f"{n}",
            complaint=generate_noise() + keywords[label] + generate_noise(),
            categories=[label],
        )
        for n, label in enumerate(labels)
    ]


def compute_holdout_f1(spark, training_rows, holdout_rows, **fit_kwargs):
    training_df = frame(spark, COMPLAINT_STORE, training_rows)
    vocabulary = Vocabulary.fit(training_df)
    terms_df = spark.createDataFrame(
        fit_term_model(training_df, vocabulary, **fit_kwargs).toArrow()
    )
    holdout_df = frame(spark, COMPLAINT_STORE, holdout_rows)
    return (
        Classifier(TermModel(terms_df), vocabulary)
        .predict(holdout_df)
        .agg(micro_f1())
        .first()[0]
    )


def test_term_selection_covers_every_label_in_large_vocabulary(spark):
    rng = random.Random(3)
    labels = [f"label {index}" for index in range(120)]
    short_text_rows = [complaint(complaint="ไฟ", categories=["short"])]
    training_rows = generate_labelled_texts(rng, labels * 11) + short_text_rows * 11
    assert (
        compute_holdout_f1(
            spark, training_rows, generate_labelled_texts(rng, labels) + short_text_rows
        )
        == 1
    )


def test_downsampling_preserves_rare_labels(spark):
    rng = random.Random(4)
    training_rows = generate_labelled_texts(
        rng, ["usual", "common"] * 1_000 + ["rare"] * 6
    )
    holdout_rows = generate_labelled_texts(rng, ["usual", "common", "rare"] * 5)
    assert compute_holdout_f1(spark, training_rows, holdout_rows, max_rows=100) == 1


def test_apply_in_arrow_groups_exclude_raw_training_text(spark, monkeypatch):
    rng = random.Random(5)
    group_sizes = []
    original_apply = GroupedData.applyInArrow

    def record_sizes_and_apply(grouped_data, *args):
        size_bytes = F.sum(F.octet_length(F.to_json(F.struct("*"))))
        group_sizes.extend(row[-1] for row in grouped_data.agg(size_bytes).collect())
        return original_apply(grouped_data, *args)

    monkeypatch.setattr(GroupedData, "applyInArrow", record_sizes_and_apply)
    texts = {"road": "ถนน🚧\nเป็นหลุม", "light": "ไฟฟ้า💡ดับทั้งซอย"}
    rows = [
        complaint(complaint=text * rng.randrange(1_000, 2_000), categories=[label])
        for label, text in [*texts.items()] * 20
    ]
    assert compute_holdout_f1(spark, rows, rows[:2]) == 1
    assert max(group_sizes) < 10_000


def test_label_accumulates_terms_across_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr("citydesk.models.training._RUNS_PER_PASS", 1)
    rows = [complaint(complaint=text, categories=["marked"]) for text in "ab🚧"] * 20
    rows += [
        complaint(complaint=text, categories=["blank"]) for text in ("", None)
    ] * 100
    assert compute_holdout_f1(spark, rows, rows) == 1


def test_classifier_meets_f1_threshold_on_holdout(spark, tables_dir, tmp_path):
    complaints_df = read_table(spark, tables_dir, "complaint_store")
    report = training.train_category_classifier(
        complaints_df, prediction.TRAINING_CUTOFF, str(tmp_path)
    )
    predicted = dict(collect_rows(spark.read.parquet(f"{tmp_path}/predictions")))
    holdout_df = complaints_df.filter(F.col("timestamp") >= prediction.TRAINING_CUTOFF)
    actual = dict(collect_rows(holdout_df, "ticket_id", "categories"))
    assert predicted.keys() == actual.keys()
    assert all(labels == sorted(set(labels)) for labels in predicted.values())
    pairs = [
        (set(predicted[ticket_id]), set(labels))
        for ticket_id, labels in actual.items()
        if labels
    ]
    f1 = 2 * sum(len(a & b) for a, b in pairs) / sum(len(a) + len(b) for a, b in pairs)
    assert f1 >= 0.75
    assert report == training.ClassifierReport(len(actual), pytest.approx(f1))


def test_classifier_trains_on_minimal_dataset(spark, smallest_tables_dir):
    predictions_df = prediction.train_category_classifier(spark, smallest_tables_dir)
    assert any(collect_sorted_values(predictions_df, "predicted"))


def test_holdout_labels_do_not_leak_into_training(spark, tmp_path):
    texts = {"road": "ถนนเป็นหลุม", "light": "ไฟฟ้าดับทั้งซอย"}
    training_rows = [
        complaint(complaint=text, categories=[label]) for label, text in texts.items()
    ] * 30
    holdout_rows = [
        complaint("late", complaint=texts["road"], timestamp=at(2), categories=["new"])
    ] * 99
    complaints_df = frame(spark, COMPLAINT_STORE, training_rows + holdout_rows)
    training.train_category_classifier(complaints_df, at(1), str(tmp_path))
    assert collect_rows(spark.read.parquet(f"{tmp_path}/predictions").distinct()) == [
        ("late", ["road"])
    ]


def test_response_time_model_beats_median_baseline(spark, tables_dir, tmp_path):
    durations = database(tables_dir).execute(f"""
        SELECT ticket_id, timezone('UTC', reported), hours FROM (
            SELECT ticket_id, {shared_sql.parse_export_time("reported_at")} AS reported,
                   date_sub('us', reported, {shared_sql.parse_export_time("last_activity")}) / 3.6e9
                       AS hours
            FROM complaint_export WHERE {shared_sql.RESOLVED}
        ) WHERE hours >= 0
    """)
    tickets = durations.fetchall()
    median_hours = median(
        row[2] for row in tickets if row[1] < prediction.TRAINING_CUTOFF
    )
    export_df = read_table(spark, tables_dir, "complaint_export")
    report = training.train_response_time_model(
        export_df, prediction.TRAINING_CUTOFF, str(tmp_path)
    )
    prediction_rows = collect_rows(spark.read.parquet(f"{tmp_path}/predictions"))
    holdout_rows = [row for row in tickets if row[1] >= prediction.TRAINING_CUTOFF]
    assert_same_rows([row[:3] for row in prediction_rows], holdout_rows)
    model_error = fmean(
        abs(math.log1p(actual) - math.log1p(predicted))
        for *_, actual, predicted in prediction_rows
    )
    baseline_error = fmean(
        abs(math.log1p(actual) - math.log1p(median_hours))
        for *_, actual, _ in prediction_rows
    )
    assert model_error <= 0.7 * baseline_error
    assert report.model_error == pytest.approx(model_error)
    assert report.baseline_error == pytest.approx(baseline_error, rel=0.01)
    reloaded_predictions_df = ResponseTimeModel.load(
        spark, f"{tmp_path}/model"
    ).predict(compute_response_times(export_df))
    assert {row[3] for row in prediction_rows} <= set(
        collect_sorted_values(reloaded_predictions_df, "predicted_hours")
    )


def test_response_time_model_learns_high_cardinality_district_effects(
    spark, either_plan
):
    district = F.col("id") % 8_000
    log_hours = 1 + F.pmod(F.hash(district), 600) / 100 + F.pmod(F.hash("id"), 50) / 100
    tickets_df = spark.range(8_000 * 21).select(
        "id",
        F.lit("{road}").alias("type"),
        district.cast("string").alias("district"),
        F.lit(at()).alias("reported_at"),
        F.expm1(log_hours).alias("actual_hours"),
    )
    training_df = tickets_df.filter("id >= 8000")
    holdout_df = tickets_df.filter("id < 8000")
    median_hours = F.lit(training_df.agg(F.median("actual_hours")).first()[0])
    predictions_df = ResponseTimeModel.fit(training_df).predict(holdout_df)
    error_exprs = mean_log_error(F.col("predicted_hours")), mean_log_error(median_hours)
    model_error, baseline_error = predictions_df.agg(*error_exprs).first()
    assert model_error <= 0.4 * baseline_error


def test_predicted_ratings_beat_mean_baseline_on_holdout(spark, tables_dir):
    export_df, ratings_df = read_tables(
        spark, tables_dir, "complaint_export", "ticket_ratings"
    )
    training_ratings_df = ratings_df.join(open_tickets(export_df), "ticket_id", "anti")
    predictions_df = predict_open_ticket_ratings(export_df, training_ratings_df)
    predictions_df = predictions_df.filter("staff_rating is null").drop("staff_rating")
    pairs = collect_rows(
        predictions_df.join(staff_ratings(ratings_df), "ticket_id"),
        "staff_rating",
        "expected_rating",
    )
    mean_rating = fmean(actual for actual, _ in pairs)
    assert len(pairs) > 100 and all(1 <= predicted <= 5 for _, predicted in pairs)
    errors = [
        fmean((actual - predicted) ** 2 for actual, predicted in pairs),
        fmean((actual - mean_rating) ** 2 for actual, _ in pairs),
    ]
    assert errors[0] < 0.9 * errors[1]


def test_models_predict_without_training_data(spark, tmp_path):
    after_cutoff = "2024-08-01 00:00:00"
    input_dir = write_tables(
        tmp_path,
        complaint_store=[complaint(timestamp=at(6_000))],
        complaint_export=[
            make_export_row(
                type=None,
                district=None,
                reported_at=after_cutoff,
                last_activity=after_cutoff,
            )
        ],
    )
    assert collect_rows(prediction.train_category_classifier(spark, input_dir)) == [
        ("T-1", [])
    ]
    (hours,) = collect_sorted_values(
        prediction.predict_response_time(spark, input_dir), "predicted_hours"
    )
    assert 0 <= hours < math.inf


def test_rank_by_urgency_prioritizes_categories_with_short_resolution_times(spark):
    def make_open_ticket(
        ticket_id, ticket_type, reported_at="2024-02-01 00:00:00", **overrides
    ):
        return make_export_row(
            ticket_id,
            type=ticket_type,
            state="open",
            reported_at=reported_at,
            **overrides,
        )

    rows = [
        *[make_export_row("done", type="{fire}", last_activity="2024-01-01 02:00:00")]
        * 50,
        *[make_export_row("done", type="{paint}", last_activity="2024-01-21 00:00:00")]
        * 50,
        make_open_ticket("done", "{fire}"),
        make_open_ticket(None, "{fire}"),
        make_open_ticket("paint", "{paint}"),
        make_open_ticket("older paint", "{paint}", reported_at="2024-01-25 00:00:00"),
        *[make_open_ticket("fire", "{fire}")] * 2,
        make_open_ticket("undated", "{fire}", reported_at="unknown"),
        make_open_ticket("elsewhere", None, district=None),
    ]
    export_df = frame(spark, COMPLAINT_EXPORT, rows)
    model = ResponseTimeModel.fit(compute_response_times(export_df))
    ranked_df = rank_by_urgency(
        open_tickets(export_df), model, as_of=F.lit(at(24 * 33))
    )
    north_priorities = enumerate(["fire", "older paint", "paint", "undated"], 1)
    assert_same_rows(
        ranked_df.select("district", "priority", "ticket_id"),
        [(None, 1, "elsewhere"), *[("North", *entry) for entry in north_priorities]],
    )


def test_every_open_sample_ticket_is_ranked_once_by_urgency(spark, tables_dir):
    ranked = prediction.prioritize_open_complaints(spark, tables_dir).toArrow()
    connection = database(tables_dir).register("ranked", ranked)
    expected = connection.execute(f"""
        SELECT ticket_id,
               row_number() OVER (PARTITION BY district ORDER BY urgency DESC NULLS LAST, ticket_id)
        FROM (
            SELECT ticket_id FROM complaint_export WHERE ticket_id IS NOT NULL
            GROUP BY ticket_id HAVING count(*) FILTER ({shared_sql.RESOLVED}) = 0
        ) LEFT JOIN ranked USING (ticket_id)
    """).fetchall()
    assert len(expected) > 100
    assert_same_rows(ranked.select(["ticket_id", "priority"]).to_pylist(), expected)
