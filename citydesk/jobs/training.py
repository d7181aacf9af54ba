"""Model training and evaluation jobs that use a time-based train/test split.

Both jobs write ``output_dir/model`` and ``output_dir/predictions``.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from citydesk.jobs.concurrency import run_concurrently
from citydesk.jobs.reporting import reported
from citydesk.models.classifier import load_term_classifier, save_term_classifier
from citydesk.models.evaluation import micro_f1
from citydesk.models.response_time import ResponseTimeModel, mean_log_error
from citydesk.models.training import fit_term_model
from citydesk.operators.resolution import compute_response_times
from citydesk.operators.vocabulary import Vocabulary
from citydesk.sources.files import write_parquet
from citydesk.workspace import materialize


@dataclass(frozen=True)
class ClassifierReport:
    complaints_predicted: int
    micro_f1: float | None


@dataclass(frozen=True)
class ResponseTimeReport:
    """Mean absolute errors of ``ln(1 + hours)``; the baseline predicts the training median."""

    tickets_predicted: int
    model_error: float | None
    baseline_error: float | None


def train_category_classifier(
    complaints_df: DataFrame, split_at: datetime, output_dir: str
) -> ClassifierReport:
    """Train on complaints before ``split_at`` and classify the rest with the saved model."""
    is_train = F.col("timestamp") < F.lit(split_at)
    train_df = complaints_df.filter(is_train & (F.size("categories") > 0))
    labels = Vocabulary.fit(train_df)
    save_term_classifier(
        fit_term_model(train_df, labels), labels, f"{output_dir}/model"
    )

    classifier = load_term_classifier(complaints_df.sparkSession, f"{output_dir}/model")
    test_df = complaints_df.filter(~is_train).select(
        "ticket_id", "complaint", "categories"
    )
    metrics = Observation()
    predictions_df = classifier.predict(test_df).observe(
        metrics, micro_f1().alias("micro_f1")
    )
    rows_written = write_parquet(
        predictions_df.select("ticket_id", "predicted"), f"{output_dir}/predictions"
    )
    return reported(ClassifierReport(rows_written, **metrics.get))


def train_response_time_model(
    export_df: DataFrame, split_at: datetime, output_dir: str
) -> ResponseTimeReport:
    """Train on tickets reported before ``split_at`` and predict response times for the rest."""
    is_train = F.col("reported_at") < F.lit(split_at)
    required_columns = ("ticket_id", "reported_at", "actual_hours", "type", "district")
    durations_df = materialize(
        compute_response_times(export_df).select(*required_columns), "durations"
    )
    train_df = durations_df.filter(is_train)
    model, median_hours = run_concurrently(
        export_df.sparkSession,
        lambda: ResponseTimeModel.fit(train_df),
        lambda: train_df.agg(F.percentile_approx("actual_hours", 0.5)).first()[0],
    )

    metrics = Observation()
    predictions_df = model.predict(durations_df.filter(~is_train)).observe(
        metrics,
        mean_log_error(F.col("predicted_hours")).alias("model_error"),
        mean_log_error(F.lit(median_hours)).alias("baseline_error"),
    )
    rows_written, _ = run_concurrently(
        export_df.sparkSession,
        lambda: write_parquet(
            predictions_df.drop("type", "district"), f"{output_dir}/predictions"
        ),
        lambda: model.save(f"{output_dir}/model"),
    )
    return reported(ResponseTimeReport(rows_written, **metrics.get))
