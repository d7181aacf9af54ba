"""Shared DataFrame helpers for the corpus operators. None of them runs Python on executors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citydesk.functions.columns import named

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def text_digest(text: Column | str) -> Column:
    """Return a SHA-256 digest to shuffle instead of the full text. Null is treated as empty."""
    return F.unhex(F.sha2(null_to_empty(text), 256))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def pack_row(df: DataFrame, without: Sequence[str] = ()) -> Column:
    """Pack the input columns into a ``row`` struct to avoid collisions with temporary columns."""
    return F.struct(*[named(name) for name in df.columns if name not in without]).alias(
        "row"
    )


def unpack_row(df: DataFrame, *result_columns: str) -> DataFrame:
    """Select the fields of ``row``, then ``result_columns``, which replace same-named fields."""
    replaced = {name.lower() for name in result_columns}
    fields = [
        name for name in df.schema["row"].dataType.names if name.lower() not in replaced
    ]
    return df.select(
        *[F.col("row")[name].alias(name) for name in fields], *result_columns
    )


def with_offsets(
    df: DataFrame,
    group_key: str,
    sort_key: Column,
    tiebreakers: Sequence[str],
    length: Column,
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``length`` within each group.

    Rows are ordered by ``sort_key``, a uniform value in [0, 1), and then by ``tiebreakers``. Since
    the key is uniform, bucketing it by range spreads a group of any size evenly across all tasks.
    Only the bucket totals are summed per group. ``group_key`` must not be null.
    """
    num_buckets = shuffle_partitions(df.sparkSession)
    bucketed_df = df.withColumns(
        {
            "_place": sort_key,
            "_stretch": F.floor(sort_key * num_buckets),
            "_length": length,
        }
    )

    def exclusive_prefix_sum(window) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("_length").over(running_window) - F.col("_length")

    bucket_offset = exclusive_prefix_sum(
        Window.partitionBy(group_key).orderBy("_stretch")
    )
    bucket_offsets_df = (
        bucketed_df.groupBy(group_key, "_stretch")
        .agg(F.sum("_length").alias("_length"))
        .select(group_key, "_stretch", bucket_offset.alias("_start"))
    )
    local_offset = exclusive_prefix_sum(
        Window.partitionBy(group_key, "_stretch").orderBy("_place", *tiebreakers)
    )
    offset = (F.col("_start") + local_offset).alias("offset")
    return bucketed_df.join(bucket_offsets_df, [group_key, "_stretch"]).select(
        *df.columns, offset
    )
