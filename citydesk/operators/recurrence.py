"""Detect recurring problems by sessionizing complaints per grid cell and category."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citydesk.functions.times import MICROS_PER_HOUR
from citydesk.operators.grid import assign_grid_cells

# Cells about 50 metres wide, and at most one week between reports.
RECURRENCE_CELLS_PER_DEGREE = 2048
MAX_GAP_HOURS = 168


def find_recurring_problems(
    complaints: DataFrame,
    cells_per_degree: int = RECURRENCE_CELLS_PER_DEGREE,
    max_gap_hours: int = MAX_GAP_HOURS,
) -> DataFrame:
    """Return one row per episode of two or more complaints in the same cell and category.

    A gap longer than ``max_gap_hours`` starts a new episode. Complaints in a time bucket of that
    length always share an episode, so each bucket is pre-aggregated before the shuffle. The window
    then sees at most one row per bucket, even if the data is heavily skewed by a default map pin.
    """
    keys = ["cell_x", "cell_y", "category"]
    time_buckets = (
        assign_grid_cells(complaints, cells_per_degree)
        .withColumn("category", F.explode(F.array_distinct("categories")))
        .groupBy(
            *keys,
            F.floor(F.unix_seconds("timestamp") / (max_gap_hours * 3600)).alias("slot")
        )
        .agg(
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
            F.count("*").alias("complaints"),
        )
    )
    window = Window.partitionBy(*keys).orderBy("slot")
    gap_micros = F.unix_micros("first_at") - F.unix_micros(
        F.lag("last_at").over(window)
    )
    return (
        time_buckets.withColumn(
            "after_gap", gap_micros > max_gap_hours * MICROS_PER_HOUR
        )
        .withColumn("episode", F.count_if("after_gap").over(window))
        .groupBy(*keys, "episode")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("complaints").alias("complaints"),
        )
        .filter(F.col("complaints") >= 2)
        .drop("episode")
    )
