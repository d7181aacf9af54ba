"""Snapshot history of the complaint export, partitioned by fetch time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from citydesk.functions.times import to_utc_ntz
from citydesk.jobs.reporting import log
from citydesk.schemas import LANDED_FILES
from citydesk.sources.downloads import get_successful_downloads
from citydesk.sources.keyed_table import KeyedTable

SNAPSHOT_FILES = StructType(
    [
        LANDED_FILES["file_id"],
        LANDED_FILES["fetched_at"],
        LANDED_FILES["body"],
        StructField("size_bytes", LongType()),
        StructField("snapshot", StringType()),
    ]
)


def snapshot_name(fetched_at: Column) -> Column:
    """Format a timestamp as compact ISO 8601 in UTC, which is safe for directory names."""
    return F.date_format(to_utc_ntz(fetched_at), "yyyyMMdd'T'HHmmss.SSSSSS'Z'")


class ExportSnapshots:
    """Raw export files, stored in one ``snapshot=<UTC time>`` partition per fetch time.

    Files become visible only after the call that stores them has written all of them, so the latest
    visible snapshot is always complete.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._files = KeyedTable(spark, path, SNAPSHOT_FILES, "file_id", ("snapshot",))

    def store(self, downloads_df: DataFrame) -> int:
        """Append successful export downloads that are not yet stored and return their count."""
        files_df = get_successful_downloads(downloads_df, "export").withColumns(
            {
                "size_bytes": F.octet_length("body").cast("bigint"),
                "snapshot": snapshot_name(F.col("fetched_at")),
            }
        )
        stored_count = self._files.append_new(files_df)
        log.info("Stored %d new export files in %s", stored_count, self._files.path)
        return stored_count

    def summary(self) -> DataFrame:
        """Return each snapshot's timestamp, file count and size without reading file bodies."""
        files_df = self._files.read()
        snapshots_df = files_df.groupBy(
            "snapshot", F.col("fetched_at").alias("snapshot_ts")
        ).agg(F.count("*").alias("files"), F.sum("size_bytes").alias("size_bytes"))
        latest_ts = files_df.agg(F.max("fetched_at")).scalar()
        return snapshots_df.withColumn("is_latest", F.col("snapshot_ts") == latest_ts)

    def read(self, snapshot: str) -> DataFrame:
        """Read the files of one snapshot, pruning all other partitions."""
        return self._files.read().filter(F.col("snapshot") == snapshot)
