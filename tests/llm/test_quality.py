import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from citydesk.llm import queries, queries_sql
from citydesk.llm.calibration import find_best_threshold_range
from citydesk.llm.isolation_forest import IsolationForest
from citydesk.llm.quality import assess_quality
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_documents,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_statistics_match_reference_sql(spark, tables_dir, tmp_path):
    eight_words = generate_text(1, 8)
    texts = [
        row[1]
        for row in load_sample_documents(spark, tables_dir) + make_edge_case_rows()
    ]
    texts += [
        eight_words,
        eight_words,
        f"{eight_words} x {eight_words}",
        "a " * 8,
        "a " * 9,
        "x\n \nx\n \nx\r\nx \n<#>",
    ]
    documents(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame([], LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    connection = duckdb.connect()
    connection.read_parquet(f"{tmp_path}/documents.parquet/*.parquet").create_view(
        "documents"
    )
    expected = connection.sql(queries_sql.RULE_STATISTICS)
    report = queries.quality_report(spark, str(tmp_path))
    actual = report.select(expected.columns).collect()
    assert sorted(map(tuple, actual)) == sorted(expected.fetchall())
    assert report.filter("kept = base_failed").isEmpty()


def test_predictions_match_held_out_labels(spark, tables_dir):
    docs, labels = (
        spark.read.parquet(f"{tables_dir}/{table_name}.parquet")
        for table_name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 3 == 0
    predictions = assess_quality(docs, labels.filter(~is_held_out)).filter(
        "not base_failed"
    )
    grouped_by_label = predictions.join(labels.filter(is_held_out), "doc_id").groupBy(
        "quality"
    )
    keep_rates = dict(grouped_by_label.agg(F.avg(F.col("kept").cast("int"))).collect())
    assert keep_rates[1] >= 0.97 and keep_rates[0] <= 0.1


def test_rejects_anomalous_text_without_negative_labels(spark):
    rows = [(n, generate_text(n, 40 + n)) for n in range(200)]
    rows += [
        (500, " ".join(f"{n}##{n * n}$$" for n in range(80))),
        (501, generate_text("fresh", 100)),
    ]
    labels = spark.createDataFrame([(n, 1) for n in range(200)], LABELS_SCHEMA)
    predictions = assess_quality(documents(spark, rows), labels).collect()
    assert [row.doc_id for row in predictions if not row.kept] == [500]


def test_isolation_forest_scores_increase_with_distance_from_inliers():
    inliers = np.random.default_rng(0).normal(size=(1_000, 3)) * [1, 1, 0]
    test_points = np.array([[0, 0, 0], [2, 0, 0], [5, 0, 0], [50, 0, 0], [50, 0, 1.0]])
    scores = IsolationForest.fit(inliers).scores(test_points)
    assert np.all(np.diff(scores) > 0) and 0 < scores[0] < 0.5 < 0.8 < scores[-1] < 1


def test_best_threshold_range_spans_gap_between_classes(spark):
    rows = [
        (0.1, False),
        (0.2, True),
        (0.3, False),
        (0.3, False),
        (0.75, True),
        (1.0, True),
    ]
    scored = spark.createDataFrame(rows, "score double, is_bad boolean")
    assert find_best_threshold_range(scored, F.col("score"), F.col("is_bad")) == (
        0.301,
        0.75,
    )


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_handles_edge_case_rows_and_labels(spark, rows):
    labels = [
        (9004, 1),
        (9004, 1),
        (9006, 1),
        (9007, None),
        (None, 0),
        (9001, 7),
        (1, 1),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    labels = with_conflicting_columns(spark.createDataFrame(labels, LABELS_SCHEMA))
    predictions = assess_quality(docs, labels).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        assert row.base_failed == (row.doc_id in (9001, 9002, 9003, 9005, 9008))
        assert 0 <= row.anomaly_score <= 1 and not (row.kept and row.base_failed)
