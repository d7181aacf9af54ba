"""Archive of the live feed, storing every accepted poll by fetch time."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from citydesk.functions.times import utc_day
from citydesk.jobs.reporting import log
from citydesk.operators.as_of import latest_at
from citydesk.operators.joins import skew_join
from citydesk.operators.sizing import collect_inline_values
from citydesk.schemas import LANDED_FILES
from citydesk.sources.files import create_empty_dataframe, read_json, write_json
from citydesk.sources.geojson import validate_polls
from citydesk.sources.keyed_table import KeyedTable
from citydesk.workspace import materialize

PAYLOADS = StructType(
    [LANDED_FILES[name] for name in ("fetched_at", "file_id", "body")]
)

POLLS = StructType(
    [
        LANDED_FILES["file_id"],
        LANDED_FILES["fetched_at"],
        StructField("accepted", BooleanType()),
        StructField("size_bytes", LongType()),
        StructField("features_count", IntegerType()),
        StructField("folder", StringType()),
    ]
)


class FeedArchive:
    """Stores accepted payloads as UTF-8 JSON Lines, timestamp first, with a manifest of all polls.

    Payloads are partitioned by day, since a partition per poll would create millions of small
    files. The manifest records each payload's partition and is written last. A run that fails
    before then is retried into the same folder, so no duplicates are stored.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._register = KeyedTable(spark, f"{path}/polls", POLLS, "file_id")

    def ingest(self, downloads: DataFrame) -> int:
        """Validate and archive polls not yet in the manifest; return the stored payload count."""
        feed = downloads.filter(F.col("dataset") == "feed")
        new_polls = self._register.without_stored(feed)
        run_folder = f"payloads/load={self._register.next_load()}"
        validated = (
            validate_polls(new_polls)
            .withColumn("day", utc_day(F.col("fetched_at")))
            .persist()
        )
        try:
            payloads = validated.filter("accepted").select(*PAYLOADS.names, "day")
            payload_count = write_json(
                payloads, f"{self.path}/{run_folder}", partitionBy="day"
            )
            folder = F.when(
                F.col("accepted"), F.concat(F.lit(f"{run_folder}/day="), "day")
            )
            poll_count = self._register.append(validated.withColumn("folder", folder))
        finally:
            validated.unpersist()
        log.info(
            "Stored %d of %d new polls in %s", payload_count, poll_count, self.path
        )
        return payload_count

    def polls(self) -> DataFrame:
        """Return the manifest, with ``is_latest`` flagging the latest accepted poll."""
        polls = self._register.read()
        sort_key = F.struct("fetched_at", "file_id")
        latest_key = polls.filter("accepted").agg(F.max(sort_key)).scalar()
        return polls.withColumn("is_latest", sort_key.eqNullSafe(latest_key))

    def fetch(self, times: DataFrame | Sequence[datetime]) -> DataFrame:
        """Return the latest accepted poll and its ``payload`` at or before each distinct time.

        Ties on fetch time are broken by the highest ``file_id``. For times before the first poll,
        ``file_id``, ``fetched_at`` and ``payload`` are null. If the matched polls span only a few
        partitions, only those partitions are read.
        """
        if not isinstance(times, DataFrame):
            times = self.spark.createDataFrame(
                [(time,) for time in times], "time timestamp"
            )
        accepted = self._register.read().filter("accepted")
        polls = accepted.select("fetched_at", "file_id", "folder")
        matched_polls = materialize(
            latest_at(times.toDF("requested_at"), polls), "wanted-polls"
        )
        folders = collect_inline_values(
            matched_polls.select("folder").dropna().distinct()
        )
        if folders is None:
            folders = ["payloads/load=*/day=*"]
        payloads = create_empty_dataframe(self.spark, PAYLOADS)
        if folders:
            payloads = read_json(
                self.spark, [f"{self.path}/{folder}" for folder in folders], PAYLOADS
            )
        bodies = payloads.select("file_id", F.col("body").alias("payload"))
        joined = skew_join(matched_polls, bodies, ["file_id"])
        return joined.select("requested_at", "file_id", "fetched_at", "payload")

    def latest(self) -> str | None:
        """Return the raw text of the latest accepted payload, or ``None`` if there is none."""
        poll = self.polls().filter("is_latest").first()
        if poll is None:
            return None
        payloads = read_json(self.spark, f"{self.path}/{poll.folder}", PAYLOADS)
        return payloads.filter(F.col("file_id") == poll.file_id).first().body
