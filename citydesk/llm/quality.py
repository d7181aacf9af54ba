"""Quality filtering with two heuristic rules and an isolation forest over the rule statistics.

The forest is trained on the statistics of documents labelled good. The anomaly threshold is
calibrated to best separate good from bad across all labelled rows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citydesk.functions.columns import deterministic_uniform
from citydesk.llm.calibration import find_best_threshold_range
from citydesk.llm.isolation_forest import IsolationForest
from citydesk.llm.rule_statistics import STATISTICS, rule_statistics
from citydesk.operators.joins import skew_join
from citydesk.operators.sizing import sample_lowest_draws
from citydesk.workspace import materialize

# Maps each count to its denominator. Features are ratios so that length alone is not anomalous.
_RATIO_FEATURES = {
    "word_chars": "n_words",
    "n_symbols": "word_chars",
    "n_punctuation": "word_chars",
    "n_digits": "word_chars",
    "n_capitals": "word_chars",
    "n_short_words": "n_words",
    "n_echo_words": "n_words",
    "n_repeat_words": "n_words",
    "n_dup_lines": "n_lines",
}
_ROWS_PER_BATCH = 1_000


@dataclass(frozen=True)
class QualitySettings:
    min_words: int = 20
    max_repeat_percent: int = 30
    training_rows: int = (
        20_000  # maximum number of labelled rows used to fit the forest
    )
    fallback_threshold: float = (
        0.7  # preferred when the labels do not determine the threshold
    )
    seed: int = 0


def assess_quality(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Score and classify each row of ``docs`` (doc_id, text) using ``labels`` (doc_id, quality).

    Returns doc_id, the counts from :func:`rule_statistics`, base_failed (too few words, or too
    many in repeated windows), anomaly_score and kept (not base_failed, and a score strictly below
    the calibrated threshold). Texts are never truncated; null or empty texts fail.

    Quality 1 is good and 0 is bad. Other values, null labels and labels without doc_id are ignored,
    and conflicting labels resolve to bad. With fewer than two good rows, no forest is fitted, the
    score is 0 and only the heuristic rules apply. There is one output row per input row, including
    duplicates, so empty input gives empty output. Extra columns are ignored.
    """
    base_failed = (F.col("n_words") < settings.min_words) | (
        100 * F.col("n_repeat_words") > settings.max_repeat_percent * F.col("n_words")
    )
    stats_df = materialize(
        docs.select("doc_id", rule_statistics(F.col("text")).alias("counts"))
        .select("doc_id", "counts.*")
        .withColumn("base_failed", base_failed),
        "rule-statistics",
    )
    doc_labels_df = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.min("quality") == 0).alias("is_bad"))
    )
    labelled_df = materialize(
        skew_join(
            stats_df.filter(~F.col("base_failed")), doc_labels_df, ["doc_id"], "inner"
        ),
        "labelled-statistics",
    )
    score, threshold = _calibrated_score(labelled_df, settings)
    passes_filter = ~F.col("base_failed") & (F.col("anomaly_score") < threshold)
    return stats_df.withColumn("anomaly_score", score).withColumn("kept", passes_filter)


def _features() -> Column:
    return F.array(
        *[
            F.col(count) / F.greatest(total, F.lit(1))
            for count, total in _RATIO_FEATURES.items()
        ]
    )


def _as_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(_RATIO_FEATURES))


def _calibrated_score(
    labelled_df: DataFrame, settings: QualitySettings
) -> tuple[Column, float]:
    # Deduplicate so that one heavily duplicated document does not dominate the training set.
    good_df = labelled_df.filter(~F.col("is_bad")).select(*STATISTICS).distinct()
    train_df = sample_lowest_draws(
        good_df,
        deterministic_uniform(F.lit(settings.seed), *STATISTICS),
        settings.training_rows,
    )
    sample = sorted(row[0] for row in train_df.select(_features()).collect())
    if len(sample) < 2:
        return F.lit(0.0), 1.0
    forest = IsolationForest.fit(np.array(sample), seed=settings.seed)

    def compute_scores(features: pa.Array) -> pa.Array:
        batches = np.array_split(
            _as_matrix(features), len(features) // _ROWS_PER_BATCH + 1
        )
        return pa.array(np.concatenate([forest.scores(batch) for batch in batches]))

    score = F.arrow_udf(compute_scores, "double")(_features())
    lower, upper = find_best_threshold_range(labelled_df, score, F.col("is_bad"))
    if upper == 1:
        return score, max(lower, settings.fallback_threshold)
    return score, (lower + upper) / 2
