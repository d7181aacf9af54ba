"""As-of (point-in-time) lookups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citydesk.functions.times import MICROS_PER_HOUR
from citydesk.operators.joins import lookup_join


def latest_at(timestamps: DataFrame, events: DataFrame) -> DataFrame:
    """Return the latest event at or before each distinct timestamp, or nulls if there is none.

    ``timestamps`` must have one column. The first column of ``events`` is the event time, and the
    greatest values in the other columns break ties. Both inputs are sorted together in hourly
    partitions, and only each hour's last event is forward-filled across partitions.
    """
    (time_col,) = timestamps.columns
    query_rows = timestamps.dropna().select(
        F.col(time_col).alias("at"), F.lit(True).alias("asked")
    )
    event_rows = events.select(
        F.col(events.columns[0]).alias("at"), F.struct("*").alias("event")
    )
    hour = F.floor(F.unix_micros("at") / MICROS_PER_HOUR).alias("hour")
    timeline = (
        query_rows.unionByName(event_rows, allowMissingColumns=True)
        .groupBy(hour, "at")
        .agg(F.max("asked").alias("asked"), F.max("event").alias("event"))
    )
    prior_hours_window = Window.orderBy("hour").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_events = (
        timeline.groupBy("hour")
        .agg(F.max("event").alias("event"))
        .select("hour", F.max("event").over(prior_hours_window).alias("carried"))
    )
    filled_df = timeline.withColumn(
        "event", F.max("event").over(Window.partitionBy("hour").orderBy("at"))
    )
    return (
        lookup_join(filled_df.filter("asked"), prior_events, ["hour"])
        .select(
            F.col("at").alias(time_col), F.coalesce("event", "carried").alias("event")
        )
        .select(time_col, "event.*")
    )
