"""Evaluation of classifier predictions against the ground-truth ``categories``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citydesk.models.classifier import Classifier

_OUTCOMES = ("true_positives", "false_positives", "false_negatives")


def _sorted_distinct(array_col: str) -> Column:
    return F.sort_array(F.array_distinct(array_col))


def review_predictions(complaints: DataFrame, classifier: Classifier) -> DataFrame:
    """Return actual and predicted categories per complaint; ``agrees`` compares them as sets."""
    predictions = classifier.predict(
        complaints.select("ticket_id", "complaint", "categories")
    )
    return predictions.withColumn(
        "agrees", _sorted_distinct("predicted") == _sorted_distinct("categories")
    )


def metrics_by_label(complaints: DataFrame, classifier: Classifier) -> DataFrame:
    """Compute TP, FP and FN counts, precision and recall for each of the classifier's labels."""
    category = F.col("category")
    is_predicted = F.array_contains("predicted", category)
    is_actual = F.array_contains("categories", category)
    counts = (
        classifier.predict(complaints)
        .withColumn("category", F.explode(F.array_union("predicted", "categories")))
        .groupBy("category")
        .agg(
            F.count_if(is_predicted & is_actual),
            F.count_if(~is_actual),
            F.count_if(~is_predicted),
        )
        .toDF("category", *_OUTCOMES)
    )
    tp, fp, fn = map(F.col, _OUTCOMES)
    return (
        classifier.labels.table.join(counts, "category", "left")
        .fillna(0, list(_OUTCOMES))
        .withColumn("precision", F.try_divide(tp, tp + fp))
        .withColumn("recall", F.try_divide(tp, tp + fn))
    )


def micro_f1() -> Column:
    """Return an aggregate for the micro-averaged F1 score of ``predicted`` over labelled rows."""
    is_labelled = F.size("categories") > 0
    tp = F.size(F.array_intersect("predicted", "categories"))
    label_count = F.size("predicted") + F.size(F.array_distinct("categories"))
    return F.try_divide(2 * F.sum(tp), F.sum(F.when(is_labelled, label_count)))
