"""Top categories, map points and summaries for the dashboard's problem page, for all districts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citydesk.functions.colors import rank_color, rank_color_hex
from citydesk.operators.categories import (
    TOP_COUNT,
    count_category_mentions,
    leading_categories,
    rank_categories,
)
from citydesk.operators.joins import lookup_join
from citydesk.operators.selection import (
    has_any_category,
    filter_by_area,
    drop_missing_coordinates,
)

_COORDINATE_COLUMNS = ("latitude", "longitude")


def top_categories(complaints: DataFrame, count: int = TOP_COUNT) -> DataFrame:
    """Return each district's most mentioned categories among complaints with coordinates."""
    return leading_categories(
        count_category_mentions(drop_missing_coordinates(complaints)), count=count
    )


def _collect_top_categories() -> Column:
    """Aggregate a district's top categories and their mention counts into an array sorted by rank."""
    is_top_category = (F.col("rank") <= TOP_COUNT) & (F.col("mentions") > 0)
    return F.sort_array(
        F.collect_list(
            F.when(is_top_category, F.struct("rank", "category", "mentions"))
        )
    )


def _collect_top_category_names() -> Column:
    return _collect_top_categories()["category"]


def map_points(complaints: DataFrame) -> DataFrame:
    """Return one point per geolocated complaint and category, coloured by its rank in the district."""
    top_by_district = (
        top_categories(complaints)
        .groupBy("district")
        .agg(_collect_top_category_names().alias("leaders"))
    )
    points = (
        lookup_join(drop_missing_coordinates(complaints), top_by_district, ["district"])
        .select("*", F.posexplode("categories").alias("position", "category"))
        .withColumn("rank", F.array_position("leaders", F.col("category")))
    )
    return points.select(
        "ticket_id",
        "position",
        "district",
        *_COORDINATE_COLUMNS,
        "category",
        F.col("complaint").alias("description"),
        F.col("image").alias("before_image"),
        F.col("image_after").alias("after_image"),
        rank_color(F.col("rank")).alias("color"),
        rank_color_hex(F.col("rank")).alias("color_hex"),
    )


def summarize_area_activity(
    complaints: DataFrame,
    subdistrict: str | None = None,
    categories: Sequence[str] = (),
) -> DataFrame:
    """Return complaint and match counts, latest time and district top categories per subdistrict.

    As on the dashboard, district-level metrics ignore the subdistrict and category filters.
    """
    subdistrict_stats = (
        filter_by_area(complaints, subdistrict=subdistrict)
        .groupBy("district", "subdistrict")
        .agg(
            F.count("*").alias("complaints"),
            F.max("timestamp").alias("latest_at"),
            F.count_if(has_any_category(categories)).alias("matching"),
        )
    )
    district_stats = (
        rank_categories(count_category_mentions(complaints))
        .groupBy("district")
        .agg(
            F.sum("mentions").alias("mentions"),
            _collect_top_categories().alias("leaders"),
        )
    )
    return subdistrict_stats.join(district_stats, "district", "left").select(
        *subdistrict_stats.columns,
        F.coalesce("mentions", F.lit(0)).alias("district_mentions"),
        F.coalesce("leaders.category", F.array()).alias("top_categories"),
        F.coalesce("leaders.mentions", F.array()).alias("top_mentions"),
    )


def build_problem_report(complaints: DataFrame) -> DataFrame:
    """Compute each district's totals, map legend and map centre in a single scan.

    The centre is the mean of the map points, so each complaint is weighted by its number of
    categories. NaN coordinates are skipped.
    """
    exploded = complaints.select(
        "district",
        *_COORDINATE_COLUMNS,
        F.posexplode_outer("categories").alias("place", "category"),
    )
    is_mention = F.col("place").isNotNull()
    point_coordinates = {
        axis: F.when(is_mention & ~F.isnan(axis), F.col(axis))
        for axis in _COORDINATE_COLUMNS
    }
    category_stats = exploded.groupBy("district", "category").agg(
        F.count_if(~is_mention | (F.col("place") == 0)).alias("complaints"),
        F.count("place").alias("mentions"),
        *[
            F.sum(value).alias(f"{axis}_sum")
            for axis, value in point_coordinates.items()
        ],
        *[
            F.count(value).alias(f"{axis}_count")
            for axis, value in point_coordinates.items()
        ],
    )
    legend_colors = F.transform(
        _collect_top_category_names(), lambda _, index: rank_color_hex(index + 1)
    )
    center_columns = [
        F.try_divide(F.sum(f"{axis}_sum"), F.sum(f"{axis}_count")).alias(
            f"center_{axis}"
        )
        for axis in _COORDINATE_COLUMNS
    ]
    return (
        rank_categories(category_stats)
        .groupBy("district")
        .agg(
            F.sum("complaints").alias("complaints"),
            F.sum("mentions").alias("mentions"),
            _collect_top_category_names().alias("top_categories"),
            legend_colors.alias("legend_colors"),
            *center_columns,
        )
    )
