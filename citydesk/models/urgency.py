"""Predict ticket urgency from historical staff ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citydesk.functions.times import parse_export_time
from citydesk.models.response_time import open_tickets
from citydesk.models.traits import AdditiveEffectsModel
from citydesk.operators.ranking import get_first_per_key
from citydesk.workspace import materialize

CAN_WAIT, AT_ONCE = 1, 5


def staff_ratings(ratings: DataFrame) -> DataFrame:
    """Return the mean rating per ticket, ignoring duplicate and out-of-range ratings."""
    return (
        ratings.filter(F.col("urgency").between(CAN_WAIT, AT_ONCE))
        .select(F.trim("ticket_id").alias("ticket_id"), "rated_at", "urgency")
        .distinct()
        .groupBy("ticket_id")
        .agg(F.avg("urgency").alias("staff_rating"))
    )


def predict_open_ticket_ratings(export: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each open ticket's ``expected_rating`` (1 to 5) and its ``staff_rating``, if any."""
    mean_ratings = materialize(staff_ratings(ratings), "staff-ratings")
    reported_at = parse_export_time(F.col("reported_at")).alias("reported_at")
    tickets = export.select("ticket_id", reported_at, "type", "district")
    history = get_first_per_key(tickets, ["ticket_id"], tickets.columns[1:]).join(
        mean_ratings, "ticket_id"
    )
    model = AdditiveEffectsModel.fit(
        history, F.col("staff_rating"), prior=(CAN_WAIT + AT_ONCE) / 2
    )
    clamped_estimate = F.least(F.greatest("estimate", F.lit(CAN_WAIT)), F.lit(AT_ONCE))
    return (
        model.estimate(open_tickets(export).join(mean_ratings, "ticket_id", "left"))
        .withColumn("expected_rating", clamped_estimate)
        .select(
            "ticket_id",
            "district",
            "subdistrict",
            "reported_at",
            "staff_rating",
            "expected_rating",
        )
    )
