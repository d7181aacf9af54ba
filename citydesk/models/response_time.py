"""Prediction of complaint resolution times, and ranking of open tickets by urgency."""

from dataclasses import dataclass
from math import log1p
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citydesk.functions.export_fields import parse_category_list
from citydesk.functions.times import hours_between, parse_export_time
from citydesk.models.traits import AdditiveEffectsModel
from citydesk.operators.cleaning import is_resolved
from citydesk.operators.ranking import add_row_numbers
from citydesk.workspace import materialize

# Prior prediction when there is no history; training data outweighs it as soon as there is any.
PRIOR_HOURS = 72.0


def _categories() -> Column:
    return parse_category_list(F.coalesce("type", F.lit(""))).alias("categories")


@dataclass(frozen=True)
class ResponseTimeModel:
    """An :class:`AdditiveEffectsModel` of ``ln(1 + hours)``.

    Durations span orders of magnitude, and the log scale makes each feature's effect multiplicative.
    """

    log_hours: AdditiveEffectsModel

    @classmethod
    def fit(cls, history: DataFrame) -> Self:
        """Fit the model on the output of ``operators.resolution.compute_response_times``."""
        return cls(
            AdditiveEffectsModel.fit(
                history, F.log1p("actual_hours"), log1p(PRIOR_HOURS)
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(AdditiveEffectsModel.load(spark, path))

    def save(self, path: str) -> None:
        self.log_hours.save(path)

    def predict(self, tickets: DataFrame) -> DataFrame:
        """Add ``predicted_hours`` to export rows. ``reported_at`` must already be a timestamp."""
        hours = F.greatest(F.expm1("estimate"), F.lit(0.0)).alias("predicted_hours")
        return self.log_hours.estimate(tickets).select(*tickets.columns, hours)


def mean_log_error(predicted_hours: Column) -> Column:
    """Return an aggregate for the mean absolute error of ``ln(1 + hours)`` against ``actual_hours``."""
    return F.avg(F.abs(F.log1p(predicted_hours) - F.log1p("actual_hours")))


def open_tickets(export: DataFrame) -> DataFrame:
    """Return the latest row of each ticket never marked resolved, with its earliest ``reported_at``."""
    tickets = export.filter(F.col("ticket_id").isNotNull())
    last_activity = parse_export_time(F.col("last_activity")).alias("last_activity")
    latest = F.max(F.struct(last_activity, "district", "subdistrict", "state", "type"))
    return (
        tickets.filter(~is_resolved())
        .groupBy("ticket_id")
        .agg(
            latest.alias("newest"),
            F.min(parse_export_time(F.col("reported_at"))).alias("reported_at"),
        )
        .join(
            tickets.filter(is_resolved()).select("ticket_id").distinct(),
            "ticket_id",
            "anti",
        )
        .select("ticket_id", "newest.*", "reported_at")
    )


def rank_by_urgency(
    tickets: DataFrame, model: ResponseTimeModel, as_of: Column | None = None
) -> DataFrame:
    """Rank open tickets within each district as ``priority``, where 1 is the most urgent.

    ``urgency`` is ``(waiting_hours + 1) / (expected_hours + 1)``. A value above 1 means the ticket
    is overdue, and it grows fastest for problem types that are usually resolved quickly. Tickets
    without a parseable timestamp have null urgency and rank last. Waiting time is measured up to
    ``as_of``, which defaults to the latest timestamp in ``tickets``.
    """
    predictions = materialize(model.predict(tickets), "open-tickets")
    if as_of is None:
        as_of = predictions.agg(
            F.max(F.greatest("reported_at", "last_activity"))
        ).scalar()
    scored = predictions.select(
        "district",
        "ticket_id",
        "subdistrict",
        "state",
        _categories(),
        "reported_at",
        hours_between(F.col("reported_at"), as_of).alias("waiting_hours"),
        F.col("predicted_hours").alias("expected_hours"),
    ).withColumn(
        "urgency", (F.col("waiting_hours") + 1) / (F.col("expected_hours") + 1)
    )
    ranked = add_row_numbers(
        scored, ["district"], [F.desc("urgency"), "ticket_id"], "priority"
    )
    return ranked.select("district", "priority", *scored.columns[1:])
