"""Change detection between two snapshots of the complaint export."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citydesk.functions.columns import fingerprint
from citydesk.operators.cleaning import is_resolved


def find_changed_tickets(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return tickets whose set of distinct records differs, labelled added, removed or changed.

    ``was_resolved`` and ``is_resolved`` indicate whether any of a ticket's records is resolved in
    the old and new snapshot respectively, and are null if the ticket is absent from that snapshot.
    Records are shuffled as fingerprints and are never collected into a per-ticket array.
    """
    in_newer = F.col("in_newer")
    combined = old_df.withColumn("in_newer", F.lit(False)).unionByName(
        new_df.withColumn("in_newer", F.lit(True))
    )
    records = (
        combined.filter(F.col("ticket_id").isNotNull())
        .groupBy("ticket_id", fingerprint(*old_df.columns))
        .agg(
            F.bool_or(F.when(~in_newer, is_resolved())).alias("was_resolved"),
            F.bool_or(F.when(in_newer, is_resolved())).alias("is_resolved"),
        )
    )
    before = F.col("was_resolved")
    after = F.col("is_resolved")
    tickets = records.groupBy("ticket_id").agg(
        F.bool_or(before.isNull() | after.isNull()).alias("differs"),
        F.bool_or(before).alias("was_resolved"),
        F.bool_or(after).alias("is_resolved"),
    )
    change = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    return tickets.filter("differs").select(
        "ticket_id", change.alias("change"), before, after
    )
