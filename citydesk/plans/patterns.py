"""Queries that sample stored complaints and find category, temporal and spatial patterns."""

from pyspark.sql import DataFrame, SparkSession

from citydesk.operators import categories, recurrence, selection, sketches
from citydesk.operators.hotspots import find_hotspots
from citydesk.sources.tables import read_table


def _read_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "complaint_store")


def explode_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one row per complaint and category, for joins and charts."""
    return categories.explode_categories(_read_complaints(spark, tables_dir)).select(
        "ticket_id",
        "position",
        "category",
        "category_idx",
        "timestamp",
        "district",
        "subdistrict",
    )


def regroup_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate the exploded categories back into one row per complaint with aligned arrays."""
    return categories.regroup_categories(explode_categories(spark, tables_dir))


def monthly_category_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count complaints by district, category and month, with the month-over-month change."""
    return categories.compute_monthly_trend(_read_complaints(spark, tables_dir))


def category_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the co-occurrence count and lift of each category pair."""
    return categories.compute_category_pair_lift(_read_complaints(spark, tables_dir))


def complaint_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find contiguous regions with unusually high complaint density."""
    return find_hotspots(_read_complaints(spark, tables_dir))


def recurring_problems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find episodes of repeated complaints with the same category and location."""
    return recurrence.find_recurring_problems(_read_complaints(spark, tables_dir))


def approx_distinct_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the number of distinct complaint locations per district."""
    return sketches.estimate_distinct_locations(_read_complaints(spark, tables_dir))


def sample_fraction(
    spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 1
) -> DataFrame:
    """Randomly sample a fraction of the complaints, deterministically for a given seed."""
    return selection.sample_fraction(
        _read_complaints(spark, tables_dir), fraction, seed
    )


def sample_rows(
    spark: SparkSession, tables_dir: str, count: int = 20, seed: int = 1
) -> DataFrame:
    """Randomly sample exactly ``count`` complaints, deterministically for a given seed."""
    return selection.sample_rows(_read_complaints(spark, tables_dir), count, seed)
