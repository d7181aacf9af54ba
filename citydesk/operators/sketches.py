"""Approximate aggregations that use fixed-size sketches to avoid shuffling every value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**14 HyperLogLog buckets give a standard error of 0.8%.
_LOG_BUCKETS = 14

# Per-partition sketches are pre-merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


def estimate_distinct_locations(complaints: DataFrame) -> DataFrame:
    """Count complaints and estimate distinct non-NaN coordinate pairs per district."""
    has_coords = ~F.isnan("latitude") & ~F.isnan("longitude")
    sketch = F.hll_sketch_agg(
        F.when(has_coords, F.xxhash64("latitude", "longitude")), _LOG_BUCKETS
    )
    return complaints.groupBy("district").agg(
        F.count("*").alias("complaints"),
        F.hll_sketch_estimate(sketch).alias("locations"),
    )


def find_frequent_values(df: DataFrame, column: str, k: int) -> DataFrame:
    """Find the heavy hitters that make up at least ``1 / k`` of a column's N non-null values.

    There are no false negatives, and no value below half that frequency is returned. ``reports``
    never undercounts and overcounts by less than ``N / (2 * k)``, because a frequent-items sketch
    with M counters has an error bound of ``3.5 * N / M``.
    """
    value = F.col(column)
    num_counters = F.lit(8 * k)
    sketches = (
        df.filter(value.isNotNull())
        .groupBy((F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .agg(
            F.call_function("approx_top_k_accumulate", value, num_counters).alias(
                "sketch"
            ),
            F.count("*").alias("total"),
        )
    )
    # Group by a constant because approx_top_k_combine fails on empty partitions.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), num_counters).alias(
            "sketch"
        ),
        F.sum("total").alias("total"),
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(2 * k))
    return (
        merged.select("total", F.inline(top_items).alias(column, "reports"))
        .filter(F.col("reports") * k >= F.col("total"))
        .drop("total")
    )
