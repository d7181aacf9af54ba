"""Size thresholds for choosing an execution strategy. They never affect results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer session setting with a default value."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Lookup tables and term models above this size use a shuffle join instead of a broadcast.
MAX_BROADCAST_BYTES = IntSetting("spark.citydesk.maxBroadcastBytes", 64 * 2**20)

# Longer lists of labels or names are joined instead of inlined as literals in the query plan.
MAX_INLINE_VALUES = IntSetting("spark.citydesk.maxInlineValues", 500)

# Rows per salt bucket for a skewed key in a shuffle join. Each extra bucket replicates one row
# from the other side of the join.
HOT_KEY_ROWS = IntSetting("spark.citydesk.hotKeyRows", 2_000)

# Maximum input size per micro-batch when a stream processes its backlog.
MAX_BATCH_BYTES = IntSetting("spark.citydesk.maxBatchBytes", 512 * 2**30)
