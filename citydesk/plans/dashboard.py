"""Dashboard queries over the stored complaints.

``store`` overrides the path of the complaint table, which defaults to the one in ``tables_dir``.
Passing None for a district or subdistrict, or an empty category list, disables that filter.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citydesk.operators import categories as category_lists
from citydesk.operators import problem_page, selection
from citydesk.sources.tables import read_store, table_path

# Default dashboard filters; the categories are "road" and "standing water".
DEFAULT_DISTRICT = "ลูมาริน"
DEFAULT_SUBDISTRICT = "โนวาเซน"
DEFAULT_CATEGORIES = ("ถนน", "น้ำขัง")

PREVIEW_ROWS = 100


def _read_complaints(
    spark: SparkSession, tables_dir: str, store: str | None, district: str | None = None
) -> DataFrame:
    path = store or table_path(tables_dir, "complaint_store")
    return selection.filter_by_area(read_store(spark, path), district)


def filter_options(
    spark: SparkSession, tables_dir: str, store: str | None = None
) -> DataFrame:
    """Return the sorted options for the district, subdistrict and category filters."""
    return selection.get_filter_options(_read_complaints(spark, tables_dir, store))


def filter_complaints(
    spark: SparkSession,
    tables_dir: str,
    district: str | None = DEFAULT_DISTRICT,
    subdistrict: str | None = DEFAULT_SUBDISTRICT,
    categories: Sequence[str] = DEFAULT_CATEGORIES,
    store: str | None = None,
) -> DataFrame:
    """Return the complaints in an area that match any of the selected categories."""
    complaints = _read_complaints(spark, tables_dir, store)
    return selection.select_complaints(complaints, district, subdistrict, categories)


def preview_complaints(
    spark: SparkSession,
    tables_dir: str,
    district: str | None = DEFAULT_DISTRICT,
    subdistrict: str | None = DEFAULT_SUBDISTRICT,
    categories: Sequence[str] = (),
    limit: int = PREVIEW_ROWS,
    store: str | None = None,
) -> DataFrame:
    """Return the first page of matching complaints, ordered by ticket ID."""
    matches = filter_complaints(
        spark, tables_dir, district, subdistrict, categories, store
    )
    return selection.get_preview(matches, limit)


def count_matching(
    spark: SparkSession,
    tables_dir: str,
    district: str | None = DEFAULT_DISTRICT,
    categories: Sequence[str] = DEFAULT_CATEGORIES[:1],
    store: str | None = None,
) -> DataFrame:
    """Count the complaints in a district that match any of the selected categories."""
    return filter_complaints(spark, tables_dir, district, None, categories, store).agg(
        F.lit(district).cast("string").alias("district"),
        F.lit(",".join(categories) or None).cast("string").alias("category"),
        F.count("*").alias("complaints"),
    )


def area_activity(
    spark: SparkSession,
    tables_dir: str,
    district: str | None = None,
    subdistrict: str | None = None,
    categories: Sequence[str] = DEFAULT_CATEGORIES,
    store: str | None = None,
) -> DataFrame:
    """Count total and matching complaints per subdistrict, with its district's top categories."""
    complaints = _read_complaints(spark, tables_dir, store, district)
    return problem_page.summarize_area_activity(complaints, subdistrict, categories)


def category_counts(
    spark: SparkSession,
    tables_dir: str,
    district: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Return each district's category counts, ranked for the bar chart."""
    counts = category_lists.count_category_mentions(
        _read_complaints(spark, tables_dir, store, district)
    )
    return category_lists.rank_categories(counts).withColumnRenamed("rank", "position")


def top_categories(
    spark: SparkSession,
    tables_dir: str,
    district: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """The three most frequent categories among each district's located complaints."""
    return problem_page.top_categories(
        _read_complaints(spark, tables_dir, store, district)
    )


def map_points(
    spark: SparkSession,
    tables_dir: str,
    district: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Return map points, colour-coded by each district's top three categories."""
    return problem_page.map_points(_read_complaints(spark, tables_dir, store, district))


def district_problem_report(
    spark: SparkSession,
    tables_dir: str,
    district: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Return each district's totals, map legend and map centre."""
    return problem_page.build_problem_report(
        _read_complaints(spark, tables_dir, store, district)
    )
