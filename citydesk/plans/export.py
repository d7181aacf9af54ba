"""Queries that profile and clean the raw complaint export and audit the dropped rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citydesk.jobs.concurrency import run_concurrently
from citydesk.jobs.export import clean_export
from citydesk.operators import cleaning, problem_page, quality, resolution, sketches
from citydesk.schemas import CLEAN_COMPLAINTS, VOCABULARY
from citydesk.sources.files import read_parquet
from citydesk.sources.tables import read_table, table_path
from citydesk.workspace import make_unique_path


def _read_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "complaint_export")


def profile_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the stored data type and the null and non-null counts of each export column."""
    return quality.profile_columns(
        read_parquet(spark, table_path(tables_dir, "complaint_export"))
    )


def parse_export_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the full export, including open tickets, into typed columns."""
    return cleaning.parse_export(_read_export(spark, tables_dir), "state")


def clean_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the typed, multi-label resolved complaints, and save their vocabulary."""
    output_dir = make_unique_path(spark, "clean-complaints")
    clean_export(
        _read_export(spark, tables_dir),
        f"{output_dir}/cleaned",
        f"{output_dir}/vocabulary",
    )
    return read_parquet(spark, f"{output_dir}/cleaned", CLEAN_COMPLAINTS)


def uncategorized_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the resolved complaints that cleaning drops because they have no category."""
    return cleaning.get_uncategorized_complaints(_read_export(spark, tables_dir))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count nulls in each required column of the categorized, resolved complaints."""
    complaints = cleaning.get_categorized_complaints(_read_export(spark, tables_dir))
    # categories_idx is null only where categories is, so counting its nulls needs no vocabulary.
    return quality.count_nulls(
        complaints.withColumn("categories_idx", F.col("categories"))
    )


def drop_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the export rows remaining after each cleaning step."""
    return cleaning.audit_dropped_rows(_read_export(spark, tables_dir))


def export_top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the three most common categories per district in the cleaned export."""
    complaints = cleaning.get_categorized_complaints(_read_export(spark, tables_dir))
    complete_df = cleaning.drop_incomplete(complaints, cleaning.REQUIRED_FIELDS_SCHEMA)
    return problem_page.top_categories(complete_df)


def category_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the full category vocabulary and compare its indices with those for resolved rows."""
    export = _read_export(spark, tables_dir)
    path = make_unique_path(spark, "vocabulary")
    _, resolved_vocab = run_concurrently(
        spark,
        lambda: cleaning.build_export_vocabulary(export).save(path),
        lambda: cleaning.build_export_vocabulary(
            export.filter(cleaning.is_resolved_with_photo())
        ),
    )
    joined_df = read_parquet(spark, path, VOCABULARY).join(
        resolved_vocab.table.withColumnRenamed("category_idx", "resolved_idx"),
        "category",
        "left",
    )
    return joined_df.withColumn(
        "same_idx", F.col("category_idx").eqNullSafe(F.col("resolved_idx"))
    )


def resolution_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each district's resolved and open ticket counts and its oldest open report time."""
    return resolution.compute_resolution_backlog(_read_export(spark, tables_dir))


def approx_response_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the median and 90th percentile resolution time per district, in hours."""
    return resolution.estimate_response_time_quantiles(_read_export(spark, tables_dir))


def approx_frequent_coordinates(
    spark: SparkSession, tables_dir: str, one_in: int = 2_000
) -> DataFrame:
    """Find unusually frequent coordinate strings, e.g. hotspots, default pins or placeholders."""
    return sketches.find_frequent_values(
        _read_export(spark, tables_dir), "coords", one_in
    )
