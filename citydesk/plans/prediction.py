"""Queries that run pretrained text models and train category, response time and urgency models."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citydesk.functions.export_fields import has_category
from citydesk.functions.logits import threshold_logits
from citydesk.jobs import training
from citydesk.models import evaluation, urgency
from citydesk.models.neural import NeuralModel
from citydesk.models.response_time import (
    ResponseTimeModel,
    open_tickets,
    rank_by_urgency,
)
from citydesk.operators.cleaning import parse_export
from citydesk.operators.resolution import compute_response_times
from citydesk.plans.inputs import load_supplied_classifier, load_supplied_model
from citydesk.sources.files import read_parquet
from citydesk.sources.tables import read_table
from citydesk.workspace import make_unique_path

# Train/test split: models are trained on data before this timestamp and tested on the rest.
TRAINING_CUTOFF = datetime(2024, 7, 1, tzinfo=UTC)


def score_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each queued complaint with the pretrained model, returning one logit per label."""
    queue = read_table(spark, tables_dir, "untagged_queue")
    return (
        load_supplied_model(spark, tables_dir)
        .score(queue, "complaint")
        .select("ticket_id", "logits")
    )


def score_text_neural(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the pretrained neural model's logits and predicted indices per queued complaint."""
    queue = read_table(spark, tables_dir, "untagged_queue")
    model = NeuralModel.from_table(read_table(spark, tables_dir, "neural_model"))
    predicted_idx = threshold_logits(F.col("logits")).alias("predicted_idx")
    return model.score(queue, "complaint").select("ticket_id", "logits", predicted_idx)


def review_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the pretrained model's predictions with stored complaints' recorded categories."""
    complaints = read_table(spark, tables_dir, "complaint_store")
    return evaluation.review_predictions(
        complaints, load_supplied_classifier(spark, tables_dir)
    )


def categorize_uncategorized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict categories for the export rows that have a comment but no category."""
    export = read_table(spark, tables_dir, "complaint_export")
    is_uncategorized = F.col("type").isNull() | ~has_category(F.col("type"))
    uncategorized_df = export.filter(is_uncategorized & F.col("comment").isNotNull())
    classifier = load_supplied_classifier(spark, tables_dir)
    return classifier.categorize(
        uncategorized_df.select("ticket_id", "comment"), "comment"
    )


def classifier_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the pretrained model's per-label precision and recall on the export."""
    export = read_table(spark, tables_dir, "complaint_export")
    labeled_df = parse_export(
        export.filter(has_category(F.col("type")) & F.col("comment").isNotNull())
    )
    return evaluation.metrics_by_label(
        labeled_df, load_supplied_classifier(spark, tables_dir)
    )


def train_category_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a classifier on complaints before the cutoff and predict categories for the rest."""
    output_dir = make_unique_path(spark, "category-classifier")
    complaints = read_table(spark, tables_dir, "complaint_store")
    training.train_category_classifier(complaints, TRAINING_CUTOFF, output_dir)
    return read_parquet(spark, f"{output_dir}/predictions")


def predict_response_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on pre-cutoff tickets; return actual and predicted resolution hours for later ones."""
    output_dir = make_unique_path(spark, "response-time")
    export = read_table(spark, tables_dir, "complaint_export")
    training.train_response_time_model(export, TRAINING_CUTOFF, output_dir)
    return read_parquet(spark, f"{output_dir}/predictions")


def prioritize_open_complaints(
    spark: SparkSession, tables_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Rank each district's open tickets by how far they exceed their predicted response time."""
    export = read_table(spark, tables_dir, "complaint_export")
    model = ResponseTimeModel.fit(compute_response_times(export))
    return rank_by_urgency(open_tickets(export), model, F.lit(as_of) if as_of else None)


def rate_open_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the urgency of each open ticket with a model trained on staff ratings."""
    export = read_table(spark, tables_dir, "complaint_export")
    return urgency.predict_open_ticket_ratings(
        export, read_table(spark, tables_dir, "ticket_ratings")
    )
