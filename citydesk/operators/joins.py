"""Skew-tolerant joins between a large table and a lookup table with unique keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from citydesk.functions.columns import all_of, fingerprint
from citydesk.operators.sizing import is_broadcastable_by_estimate
from citydesk.settings import HOT_KEY_ROWS, MAX_BROADCAST_BYTES
from citydesk.workspace import materialize

VALUE_ID = "_value_id"

# Any key beyond the hottest 10,000 holds less than 0.01% of the rows and is not salted.
_MAX_HOT_KEYS = 10_000
_MAX_SALT_BUCKETS = 10_000
_STREAM_SALT_BUCKETS = 16


class LookupTable:
    """A table with at most one row per join key, sized once and reusable across joins.

    A small table is broadcast to avoid shuffling the other side. Otherwise both sides are shuffled
    by :func:`skew_join`. ``measure`` skips the optimizer's size estimate, which is too low for
    exploded rows, and materializes the table so that later joins do not recompute it.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], measure: bool = False):
        self.keys = list(keys)
        self.table = table
        self.is_small = not measure and is_broadcastable_by_estimate(table)
        if not self.is_small:
            self.table, size_bytes = _materialize_and_measure(table)
            self.is_small = size_bytes < MAX_BROADCAST_BYTES.get(table.sparkSession)

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        if self.is_small:
            return df.join(F.broadcast(self.table), self.keys, how)
        return skew_join(df, self.table, self.keys, how)


def _materialize_and_measure(table: DataFrame) -> tuple[DataFrame, int]:
    observation = Observation()
    row_bytes = F.octet_length(F.to_json(F.struct("*")))
    materialized = materialize(
        table.observe(observation, F.sum(row_bytes).alias("bytes")), "lookup"
    )
    return materialized, observation.get["bytes"] or 0


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a table with at most one row per key; see :class:`LookupTable`."""
    return LookupTable(table, keys).join(df, how)


def skew_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run an inner, left, semi or anti shuffle join, salting hot keys to spread them across tasks.

    A first pass counts the keys so that ``table`` rows are replicated only for hot keys. A stream
    cannot be counted in advance, so every key gets a fixed number of salt buckets. The salt comes
    from the input partition ID: unlike a random number it is stable across task retries, and
    unlike a row hash it also separates identical rows.
    """
    keys = list(keys)
    if df.isStreaming:
        salt_buckets = F.lit(_STREAM_SALT_BUCKETS)
    else:
        hot_keys = F.broadcast(_find_hot_keys(df, keys))
        df = df.join(hot_keys, keys, "left")
        table = table.join(hot_keys, keys, "left")
        salt_buckets = F.coalesce("_splits", F.lit(1))
    has_key = all_of(F.col(key).isNotNull() for key in keys)
    salt = F.spark_partition_id() % F.when(has_key, salt_buckets).otherwise(
        _MAX_SALT_BUCKETS
    )
    salted = df.withColumn("_salt", salt).drop("_splits")
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_buckets - 1))
    ).drop("_splits")
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _find_hot_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    rows_per_task = HOT_KEY_ROWS.get(df.sparkSession)
    salt_buckets = F.least(
        F.ceil(F.count("*") / rows_per_task), F.lit(_MAX_SALT_BUCKETS)
    ).cast("int")
    return (
        df.groupBy(*keys)
        .agg(salt_buckets.alias("_splits"))
        .filter(F.col("_splits") > 1)
        .orderBy(F.desc("_splits"), *keys)
        .limit(_MAX_HOT_KEYS)
    )


def compute_per_distinct_value(
    df: DataFrame, column: str, compute: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``compute`` to the distinct values of ``column`` and join the results back to ``df``.

    ``compute`` receives the columns ``VALUE_ID`` and ``value`` and must return at most one row per
    ``VALUE_ID``. This lets a value be exploded, joined and regrouped even if ``df`` has no key.
    """
    with_value_id = df.withColumn(VALUE_ID, fingerprint(column))
    distinct_values = with_value_id.select(
        VALUE_ID, F.col(column).alias("value")
    ).distinct()
    return (
        LookupTable(compute(distinct_values), [VALUE_ID], measure=True)
        .join(with_value_id)
        .drop(VALUE_ID)
    )
