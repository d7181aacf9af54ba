"""Clean the raw, all-string export into a typed, multi-label table of resolved complaints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from citydesk.functions.columns import all_of, named, evaluate_once
from citydesk.functions.export_fields import (
    has_category,
    parse_category_list,
    parse_latitude,
    parse_longitude,
)
from citydesk.functions.times import parse_export_time
from citydesk.operators.vocabulary import Vocabulary
from citydesk.schemas import CLEAN_COMPLAINTS, LOCATED_QUEUE

# The state of a resolved ticket: Thai for "finished".
RESOLVED_STATE = "เสร็จสิ้น"

# Fields a complaint must have, in addition to a category, to be kept during cleaning.
REQUIRED_FIELDS_SCHEMA = StructType(
    [CLEAN_COMPLAINTS[name] for name in LOCATED_QUEUE.names]
)


def is_resolved() -> Column:
    """Check whether a ticket's state exactly matches ``RESOLVED_STATE``. Never returns null."""
    return F.col("state").isNotNull() & (F.col("state") == RESOLVED_STATE)


def is_resolved_with_photo() -> Column:
    """Check whether an export row is resolved and has a photo of the repair."""
    return is_resolved() & F.col("photo_after").isNotNull()


def parse_export(export: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Rename and parse the export's fields. No rows are dropped; malformed values become null."""
    return export.select(
        "ticket_id",
        F.col("comment").alias("complaint"),
        parse_export_time(F.col("last_activity")).alias("timestamp"),
        F.col("photo").alias("image"),
        F.col("photo_after").alias("image_after"),
        parse_latitude(F.col("coords")).alias("latitude"),
        parse_longitude(F.col("coords")).alias("longitude"),
        "district",
        "subdistrict",
        *extra_cols,
        parse_category_list(F.col("type")).alias("categories"),
    )


def get_categorized_complaints(export: DataFrame) -> DataFrame:
    """Return parsed, resolved complaints that have at least one category."""
    return parse_export(
        export.filter(is_resolved_with_photo() & has_category(F.col("type")))
    )


def get_uncategorized_complaints(export: DataFrame) -> DataFrame:
    """Return parsed, resolved complaints whose category list is non-null but has no categories."""
    uncategorized_df = export.filter(
        is_resolved_with_photo() & ~has_category(F.col("type"))
    )
    return parse_export(uncategorized_df).drop("categories")


def build_export_vocabulary(export: DataFrame) -> Vocabulary:
    """Build the category vocabulary. Lists often repeat, so they are deduplicated before parsing."""
    category_lists = export.select("type").distinct()
    return Vocabulary.fit(
        category_lists.withColumn(
            "categories", evaluate_once(parse_category_list(F.col("type")))
        )
    )


def is_complete(schema: StructType) -> Column:
    """Check that all required fields are non-null. Empty strings and NaN count as present."""
    return all_of(
        named(field.name).isNotNull() for field in schema if not field.nullable
    )


def drop_incomplete(df: DataFrame, schema: StructType) -> DataFrame:
    """Drop rows that have a null in any non-nullable field of ``schema``."""
    return df.filter(is_complete(schema))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``, and apply its field metadata."""
    return df.select(
        [
            named(f.name).cast(f.dataType).alias(f.name, metadata=f.metadata)
            for f in schema
        ]
    )


def audit_dropped_rows(export: DataFrame) -> DataFrame:
    """Return a one-row summary of the row counts after each cleaning step, computed in one pass."""
    parsed_df = parse_export(
        export,
        is_resolved_with_photo().alias("resolved"),
        (is_resolved_with_photo() & has_category(F.col("type"))).alias("categorized"),
    )
    counts = parsed_df.agg(
        F.count("*").alias("raw_rows"),
        F.count_if("resolved").alias("resolved_rows"),
        F.count_if("categorized").alias("categorized_rows"),
        F.count_if(F.col("categorized") & is_complete(REQUIRED_FIELDS_SCHEMA)).alias(
            "kept_rows"
        ),
    )
    return counts.withColumn(
        "dropped_rows", F.col("categorized_rows") - F.col("kept_rows")
    )
