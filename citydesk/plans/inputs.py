"""Loaders for the area index and the pretrained classifier, shared by several queries."""

from pyspark.sql import SparkSession

from citydesk.jobs.concurrency import run_concurrently
from citydesk.models.classifier import Classifier
from citydesk.models.terms import TermModel
from citydesk.operators.cleaning import build_export_vocabulary
from citydesk.operators.spatial import AreaIndex
from citydesk.sources.tables import read_table


def load_area_index(spark: SparkSession, tables_dir: str) -> AreaIndex:
    return AreaIndex(read_table(spark, tables_dir, "boundaries"))


def load_supplied_model(spark: SparkSession, tables_dir: str) -> TermModel:
    return TermModel(read_table(spark, tables_dir, "model_terms"))


def load_supplied_classifier(spark: SparkSession, tables_dir: str) -> Classifier:
    """Load the pretrained model and map its outputs to the full export's sorted categories."""
    model, labels = run_concurrently(
        spark,
        lambda: load_supplied_model(spark, tables_dir),
        lambda: build_export_vocabulary(
            read_table(spark, tables_dir, "complaint_export")
        ),
    )
    return Classifier(model, labels)
