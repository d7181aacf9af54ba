"""Size checks that choose between a fast plan for small data and a scalable plan for any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citydesk.settings import MAX_BROADCAST_BYTES, MAX_INLINE_VALUES

# Spark's minimum split size. With less input than this per core, some cores sit idle.
_SMALL_SCAN_BYTES_PER_CORE = 4 * 2**20

# Safety factor for the broadcast threshold, since estimates are based on compressed file sizes.
_ESTIMATE_MARGIN = 8


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes, without triggering a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable_by_estimate(df: DataFrame) -> bool:
    """Return whether the size estimate alone shows that ``df`` is safe to broadcast."""
    return estimate_size_bytes(df) * _ESTIMATE_MARGIN < MAX_BROADCAST_BYTES.get(
        df.sparkSession
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small batch input across all cores ahead of expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        df.isStreaming
        or estimate_size_bytes(df) > num_cores * _SMALL_SCAN_BYTES_PER_CORE
    ):
        return df
    return df.repartition(num_cores)


def collect_inline_values(values_df: DataFrame) -> list | None:
    """Collect a single-column DataFrame's sorted values, or return None if too many to inline."""
    limit = MAX_INLINE_VALUES.get(values_df.sparkSession)
    rows = values_df.orderBy(*values_df.columns).limit(limit + 1).collect()
    return [row[0] for row in rows] if len(rows) <= limit else None


def build_top_levels_filter(df: DataFrame, level: Column, limit: int) -> Column:
    """Build a predicate that selects as many of the highest levels as fit within ``limit`` rows.

    Sorting with a large limit would shuffle that many rows from every task to a single task. This
    collects only the row count per level, so levels should be log-scale buckets.
    """
    for cutoff_level, count in sorted(
        df.groupBy(level).count().collect(), reverse=True
    ):
        limit -= count
        if limit < 0:
            return level > cutoff_level
    return F.lit(True)


def sample_lowest_draws(df: DataFrame, random_value: Column, limit: int) -> DataFrame:
    """Sample the rows with the lowest ``random_value``.

    Returns all rows if they fit within ``limit``, otherwise about 90-100% of ``limit`` rows.
    """
    level = F.floor(-8 * F.log2(F.greatest(random_value, F.lit(2.0**-64))))
    return df.filter(build_top_levels_filter(df, level, limit))
