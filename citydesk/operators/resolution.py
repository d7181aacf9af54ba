"""Ticket resolution rates and response times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citydesk.functions.columns import evaluate_once
from citydesk.functions.times import hours_between, parse_export_time
from citydesk.operators.cleaning import is_resolved

# The quantile rank error is at most 1 / accuracy of a district's row count.
_QUANTILE_ACCURACY = 1_000


def compute_resolution_backlog(export: DataFrame) -> DataFrame:
    """Return each district's resolved and open ticket counts and oldest open report time.

    A ticket counts as resolved in a district if any of its rows in that district is resolved.
    """
    open_since = parse_export_time(F.when(~is_resolved(), F.col("reported_at")))
    tickets = (
        export.filter(F.col("ticket_id").isNotNull())
        .groupBy("district", "ticket_id")
        .agg(
            F.bool_or(is_resolved()).alias("resolved"),
            F.min(open_since).alias("open_since"),
        )
    )
    resolved = F.col("resolved")
    return tickets.groupBy("district").agg(
        F.count("*").alias("tickets"),
        F.count_if(resolved).alias("resolved_tickets"),
        F.count_if(~resolved).alias("open_tickets"),
        (F.count_if(resolved) / F.count("*")).alias("resolved_share"),
        F.min(F.when(~resolved, F.col("open_since"))).alias("oldest_open"),
    )


def compute_response_times(export: DataFrame) -> DataFrame:
    """Return resolved rows with ``actual_hours``, dropping invalid times and negative durations.

    ``reported_at`` is converted to a timestamp.
    """
    resolved_at = parse_export_time(F.col("last_activity"))
    return (
        export.filter(is_resolved())
        .withColumn(
            "reported_at", evaluate_once(parse_export_time(F.col("reported_at")))
        )
        .withColumn(
            "actual_hours",
            evaluate_once(hours_between(F.col("reported_at"), resolved_at)),
        )
        .filter(F.col("actual_hours") >= 0)
    )


def estimate_response_time_quantiles(export: DataFrame) -> DataFrame:
    """Compute the approximate median and 90th percentile of hours to resolution per district."""
    quantiles = F.percentile_approx("actual_hours", [0.5, 0.9], _QUANTILE_ACCURACY)
    return (
        compute_response_times(export)
        .groupBy("district")
        .agg(
            F.count("*").alias("resolved_rows"),
            quantiles[0].alias("p50_hours"),
            quantiles[1].alias("p90_hours"),
        )
    )
