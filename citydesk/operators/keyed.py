"""Primary key, not-null and length constraints on complaints, which Parquet cannot enforce."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citydesk.functions.columns import fingerprint
from citydesk.operators.cleaning import is_complete
from citydesk.schemas import COMPLAINT_STORE, MAX_NAME_LENGTH, MAX_TICKET_ID_LENGTH

KEY_COLUMN = "ticket_id"


def build_row_violation_checks() -> dict[str, Column]:
    """Map each row-level rule to a predicate that is true when the rule is violated."""
    max_area_length = F.greatest(F.length("district"), F.length("subdistrict"))
    return {
        "missing_value": ~is_complete(COMPLAINT_STORE),
        "id_too_long": F.length(KEY_COLUMN) > MAX_TICKET_ID_LENGTH,
        "area_too_long": max_area_length > MAX_NAME_LENGTH,
        "category_too_long": F.exists(
            "categories", lambda name: F.length(name) > MAX_NAME_LENGTH
        ),
    }


def get_first_violated_rule() -> Column:
    """Return the name of the first rule a row violates, or null for a valid row."""
    return F.coalesce(
        *[
            F.when(is_violated, rule)
            for rule, is_violated in build_row_violation_checks().items()
        ]
    )


def find_append_violations(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Return one row per ticket in ``batch`` and violated rule that blocks a strict append.

    In addition to the row-level rules, a ticket must not be duplicated (``repeated_key``) or be in
    ``existing`` (``already_stored``). ``bad_rows`` counts the ticket's rows that violate the rule.
    """
    row_checks = build_row_violation_checks()
    tickets = batch.groupBy(KEY_COLUMN).agg(
        F.count("*").alias("rows"),
        *[
            F.count_if(is_violated).alias(rule)
            for rule, is_violated in row_checks.items()
        ],
    )
    row_count = F.col("rows")
    violation_counts = tickets.join(
        existing.select(KEY_COLUMN, F.lit(True).alias("stored")), KEY_COLUMN, "left"
    ).select(
        KEY_COLUMN,
        *row_checks,
        F.when(row_count > 1, row_count).alias("repeated_key"),
        F.when(F.col("stored"), row_count).alias("already_stored"),
    )
    return violation_counts.unpivot(KEY_COLUMN, None, "rule", "bad_rows").filter(
        F.col("bad_rows") > 0
    )


def find_duplicate_tickets(df: DataFrame, precedence: Column) -> DataFrame:
    """Return each duplicated ticket's highest precedence (``leading``) and whether tied rows conflict.

    Only keys and digests are shuffled. The highest-precedence rows are identical only if their min
    and max digests match. Both are plain aggregates, which allows map-side partial aggregation.
    """
    # Normalize before hashing: as strings, timestamps lose microseconds and -0.0 differs from 0.0.
    normalizers = {"timestamp": F.unix_micros, "double": lambda name: F.col(name) + 0.0}
    digest = fingerprint(
        *[
            normalizers.get(data_type, F.col)(name).alias(name)
            for name, data_type in df.dtypes
        ]
    )
    min_digest = F.min(F.struct(-F.col("precedence"), "digest")).digest
    max_digest = F.max(F.struct("precedence", "digest")).digest
    return (
        df.select(KEY_COLUMN, precedence.alias("precedence"), digest.alias("digest"))
        .groupBy(KEY_COLUMN)
        .agg(
            F.count("*").alias("rows"),
            F.max("precedence").alias("leading"),
            (min_digest != max_digest).alias("disputed"),
        )
        .filter(F.col("rows") > 1)
        .drop("rows")
    )
