"""Filter, preview and sample complaints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citydesk.functions.columns import all_of, deterministic_uniform, literal_array


def filter_by_area(
    complaints: DataFrame, district: str | None = None, subdistrict: str | None = None
) -> DataFrame:
    """Filter complaints by exact district and subdistrict name; ``None`` skips that filter."""
    filters = {"district": district, "subdistrict": subdistrict}
    return complaints.filter(
        all_of(
            F.col(column) == value
            for column, value in filters.items()
            if value is not None
        )
    )


def has_any_category(categories: Sequence[str]) -> Column:
    """Check whether a complaint has any of ``categories``; always true if none are given."""
    if not categories:
        return F.lit(True)
    return F.arrays_overlap("categories", literal_array(categories, "string"))


def filter_by_categories(complaints: DataFrame, categories: Sequence[str]) -> DataFrame:
    return complaints.filter(has_any_category(categories))


def drop_missing_coordinates(complaints: DataFrame) -> DataFrame:
    """Drop complaints with a null latitude or longitude. Zero and NaN values are kept."""
    return complaints.filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )


def select_complaints(
    complaints: DataFrame,
    district: str | None = None,
    subdistrict: str | None = None,
    categories: Sequence[str] = (),
) -> DataFrame:
    """Apply the dashboard's filters, matching the area and any of ``categories``."""
    return filter_by_categories(
        filter_by_area(complaints, district, subdistrict), categories
    )


def get_preview(complaints: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` complaints by ticket ID, with a 1-based ``position``.

    Each task keeps only its local top rows, and the window sees at most ``limit`` rows.
    """
    first_rows = complaints.orderBy("ticket_id").limit(limit)
    return first_rows.withColumn(
        "position", F.row_number().over(Window.orderBy("ticket_id"))
    )


def get_filter_options(complaints: DataFrame) -> DataFrame:
    """Return the distinct districts, subdistricts and categories, numbered in code point order.

    ``parent`` is the district for a subdistrict and an empty string otherwise.
    """

    def make_option(kind: str, parent: Column, choice: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"), parent.alias("parent"), choice.alias("choice")
        )

    area_options = F.array(
        make_option("district", F.lit(""), F.col("district")),
        make_option("subdistrict", F.col("district"), F.col("subdistrict")),
    )
    category_options = F.transform(
        "categories", lambda name: make_option("category", F.lit(""), name)
    )
    options = complaints.select(
        F.inline_outer(F.concat(area_options, category_options))
    ).distinct()
    window = Window.partitionBy("kind", "parent").orderBy("choice")
    return options.withColumn("position", F.row_number().over(window))


def sample_fraction(
    rows: DataFrame, fraction: float, seed: int, key: str = "ticket_id"
) -> DataFrame:
    """Sample each row independently with probability ``fraction``."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    return rows.filter(deterministic_uniform(F.lit(seed), key) < fraction)


def sample_rows(
    rows: DataFrame, count: int, seed: int, key: str = "ticket_id"
) -> DataFrame:
    """Sample exactly ``count`` rows without replacement, or all rows if there are fewer."""
    sampled = (
        rows.withColumn("_lot", deterministic_uniform(F.lit(seed), key))
        .orderBy("_lot", key)
        .limit(count)
    )
    return sampled.drop("_lot")
