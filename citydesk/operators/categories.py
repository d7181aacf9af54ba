"""Explode, regroup and aggregate complaint categories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citydesk.functions.columns import evaluate_once
from citydesk.functions.times import utc_day

TOP_COUNT = 3


def explode_categories(complaints: DataFrame) -> DataFrame:
    """Return one row per complaint and category, with its ``position`` and ``category_idx``.

    Null and empty elements are dropped without shifting the positions of the others.
    """
    return (
        complaints.select("*", F.posexplode("categories").alias("position", "category"))
        .filter(F.col("category") != "")
        .withColumn("category_idx", F.get("categories_idx", "position").try_cast("int"))
        .drop("categories", "categories_idx")
    )


def regroup_categories(mentions: DataFrame) -> DataFrame:
    """Reverse :func:`explode_categories` into one row per complaint, preserving array order.

    The remaining columns form the grouping key, so they must uniquely identify a complaint.
    """
    item_cols = ("position", "category", "category_idx")
    items = F.sort_array(F.collect_list(F.struct(*item_cols)))
    return mentions.groupBy(
        [name for name in mentions.columns if name not in item_cols]
    ).agg(
        items["category"].alias("categories"),
        items["category_idx"].cast("array<float>").alias("categories_idx"),
    )


def count_category_mentions(
    complaints: DataFrame, group_cols: Sequence[str] = ("district",)
) -> DataFrame:
    """Count the mentions of each category per group, including duplicates within a complaint."""
    # A plain explode makes the optimizer add a filter that recomputes derived arrays.
    exploded_df = complaints.select(
        *group_cols, F.explode_outer("categories").alias("category")
    )
    mentions = exploded_df.filter(F.col("category").isNotNull())
    return mentions.groupBy(*group_cols, "category").agg(F.count("*").alias("mentions"))


def rank_categories(
    counts: DataFrame, group_cols: Sequence[str] = ("district",)
) -> DataFrame:
    """Add each category's ``rank`` in its group: most mentions first, ties in code point order."""
    window = Window.partitionBy(*group_cols).orderBy(F.desc("mentions"), "category")
    return counts.withColumn("rank", F.row_number().over(window))


def leading_categories(
    counts: DataFrame, group_cols: Sequence[str] = ("district",), count: int = TOP_COUNT
) -> DataFrame:
    """Return the top ``count`` categories per group from :func:`count_category_mentions`."""
    ranked_df = rank_categories(counts, group_cols).filter(F.col("rank") <= count)
    return ranked_df.select(*group_cols, "rank", "category", "mentions")


def compute_monthly_trend(complaints: DataFrame) -> DataFrame:
    """Count complaints per district, category and UTC month, with the month-over-month change."""
    counts = (
        complaints.select(
            "district",
            F.trunc(utc_day(F.col("timestamp")), "month").alias("month"),
            F.explode(F.array_distinct("categories")).alias("category"),
        )
        .groupBy("district", "category", "month")
        .agg(F.count("*").alias("complaints"))
    )
    window = Window.partitionBy("district", "category").orderBy("month")
    is_consecutive = F.lag("month").over(window) == F.add_months("month", -1)
    previous_count = F.when(is_consecutive, F.lag("complaints").over(window)).otherwise(
        0
    )
    return counts.withColumn("previous_complaints", previous_count).withColumn(
        "change", F.col("complaints") - F.col("previous_complaints")
    )


def compute_category_pair_lift(complaints: DataFrame) -> DataFrame:
    """Return co-occurring category pairs with their ``lift`` over independent occurrence.

    Complaints are pre-aggregated into counts per distinct category set, so pairs are generated
    once per set instead of once per complaint.
    """
    category_set = evaluate_once(F.sort_array(F.array_distinct("categories"))).alias(
        "names"
    )
    set_counts = (
        complaints.select(category_set)
        .groupBy("names")
        .agg(F.count("*").alias("complaints"))
    )
    exploded_df = set_counts.select(
        "*", F.posexplode("names").alias("place", "category")
    )
    category_counts = exploded_df.groupBy("category").agg(
        F.sum("complaints").alias("complaints")
    )
    total_categorized = (
        exploded_df.filter(F.col("place") == 0).agg(F.sum("complaints")).scalar()
    )
    remaining_categories = F.slice("names", F.col("place") + 2, F.size("names"))
    pair_counts = (
        exploded_df.withColumn("category_b", F.explode(remaining_categories))
        .groupBy(F.col("category").alias("category_a"), "category_b")
        .agg(F.sum("complaints").alias("together"))
    )
    count_product = F.col("complaints_a").cast("double") * F.col("complaints_b")
    return (
        pair_counts.join(
            category_counts.toDF("category_a", "complaints_a"), "category_a"
        )
        .join(category_counts.toDF("category_b", "complaints_b"), "category_b")
        .select("category_a", "category_b", "together", "complaints_a", "complaints_b")
        .withColumn(
            "lift", F.col("together").cast("double") * total_categorized / count_product
        )
    )
