"""Landing and cleaning the complaint export."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from citydesk.jobs.concurrency import run_concurrently
from citydesk.jobs.reporting import reported
from citydesk.operators import cleaning
from citydesk.schemas import CLEAN_COMPLAINTS, COMPLAINT_EXPORT
from citydesk.sources.downloads import parse_csv_records
from citydesk.sources.files import write_parquet


@dataclass(frozen=True)
class LandReport:
    row_count: int
    column_count: int
    column_names: list[str]
    output_path: str


@dataclass(frozen=True)
class CleanReport:
    rows_before_dropping_incomplete: int
    rows_written: int
    vocabulary_size: int


def parse_export_records(files: DataFrame) -> DataFrame:
    """Parse downloaded export files into the export schema, dropping malformed records."""
    return parse_csv_records(files, COMPLAINT_EXPORT.names)


def land_export(records: DataFrame, path: str) -> LandReport:
    """Overwrite the Parquet table at ``path`` with raw export records.

    Records come from :func:`parse_export_records`, or from ``sources.files.read_csv_by_name`` for
    CSV files on storage.
    """
    landed = cleaning.conform_to_schema(records, COMPLAINT_EXPORT)
    rows_written = write_parquet(landed, path)
    return reported(LandReport(rows_written, len(landed.columns), landed.columns, path))


def clean_export(export: DataFrame, path: str, vocabulary_path: str) -> CleanReport:
    """Overwrite the table at ``path`` with the resolved, categorized and complete complaints.

    Categories are indexed before incomplete rows are dropped, so a missing photo or coordinate
    never shifts the indices. One narrow scan builds the vocabulary; the main pass has no shuffle.
    """
    complaints = cleaning.get_categorized_complaints(export)
    observation = Observation()
    vocabulary = cleaning.build_export_vocabulary(
        export.filter(cleaning.is_resolved_with_photo())
    )
    encoded = vocabulary.encode(complaints).observe(
        observation, F.count("*").alias("rows")
    )
    complete_rows = cleaning.drop_incomplete(encoded, CLEAN_COMPLAINTS)
    counts = run_concurrently(
        export.sparkSession,
        lambda: write_parquet(
            cleaning.conform_to_schema(complete_rows, CLEAN_COMPLAINTS), path
        ),
        lambda: vocabulary.save(vocabulary_path),
    )
    return reported(CleanReport(observation.get["rows"], *counts))
