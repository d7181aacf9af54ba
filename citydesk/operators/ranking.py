"""Deduplicate and number rows without shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citydesk.functions.columns import named
from citydesk.operators.joins import lookup_join
from citydesk.workspace import materialize


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order_by``, using map-side partial aggregation."""
    non_key_struct = F.struct(*[named(name) for name in df.columns if name not in keys])
    first_rows = df.groupBy(*keys).agg(
        F.min_by(non_key_struct, F.struct(*order_by)).alias("_first")
    )
    return first_rows.select(*keys, "_first.*").select(*map(named, df.columns))


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_column: str,
) -> DataFrame:
    """Number each group's rows from 1 by ``order_by``, like ``row_number``, for groups of any size.

    A window sorts each group in one task. Range partitioning instead splits large groups across
    evenly sized partitions, and each partition is offset by the group's preceding row count.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumn("_range", F.struct(*keys, F.spark_partition_id().alias("_number")))
        .withColumn("_place", F.monotonically_increasing_id()),
        "numbered",
    )
    window = Window.partitionBy(*[F.col("_range")[key] for key in keys]).orderBy(
        "_range"
    )
    preceding_count = F.sum("rows").over(window) - F.col("rows")
    offsets = (
        partitioned.groupBy("_range")
        .agg(F.count("*").alias("rows"), F.min("_place").alias("first_place"))
        .select("_range", (preceding_count - F.col("first_place") + 1).alias("_offset"))
    )
    row_number = (F.col("_place") + F.col("_offset")).alias(output_column)
    return lookup_join(partitioned, offsets, ["_range"], "inner").select(
        *df.columns, row_number
    )
