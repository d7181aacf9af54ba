"""Classification of complaint texts, combining any scoring model with a label vocabulary."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citydesk.models.terms import TermModel
from citydesk.operators.vocabulary import Vocabulary
from citydesk.schemas import MODEL_TERMS
from citydesk.sources.files import read_parquet, write_parquet


class TextModel(Protocol):
    """A multi-label model, such as ``TermModel`` or ``NeuralModel``."""

    def predict(self, df: DataFrame, text_col: str, threshold: float) -> DataFrame:
        """Add ``predicted_idx``, the sorted output indices with probability >= ``threshold``."""


@dataclass(frozen=True)
class Classifier:
    """Predicts every output with probability >= ``threshold``; output i maps to label i."""

    model: TextModel
    labels: Vocabulary
    threshold: float = 0.5

    def predict(self, df: DataFrame, text_col: str = "complaint") -> DataFrame:
        """Add sorted indices as ``predicted_idx`` and labels as ``predicted``; both may be empty.

        An output without a label appears only in ``predicted_idx``.
        """
        predictions = self.model.predict(df, text_col, self.threshold)
        return self.labels.decode(predictions, "predicted_idx", "predicted")

    def categorize(self, df: DataFrame, text_col: str = "complaint") -> DataFrame:
        """Add the predictions as the complaint table's ``categories`` and ``categories_idx``."""
        return self.predict(df, text_col).select(
            *df.columns,
            F.col("predicted").alias("categories"),
            F.col("predicted_idx").cast("array<float>").alias("categories_idx"),
        )


def save_term_classifier(terms: DataFrame, labels: Vocabulary, path: str) -> None:
    """Save a term model together with its labels so that they stay in sync."""
    write_parquet(terms, f"{path}/terms")
    labels.save(f"{path}/labels")


def load_term_classifier(spark: SparkSession, path: str) -> Classifier:
    """Load a classifier saved by :func:`save_term_classifier`."""
    terms = read_parquet(spark, f"{path}/terms", MODEL_TERMS)
    return Classifier(TermModel(terms), Vocabulary.load(spark, f"{path}/labels"))
