"""Tables maintained incrementally by streaming aggregations.

Every aggregate is a count, min or max, so results are independent of arrival order and batch size,
and skewed keys are partially aggregated before the shuffle. Running aggregates are kept in Spark's
state store, which recovers to the last committed batch on restart.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from citydesk.functions.times import parse_export_time, utc_day
from citydesk.operators.categories import count_category_mentions, leading_categories
from citydesk.operators.spatial import AreaIndex
from citydesk.sources.batches import BatchArchive, UpsertTable
from citydesk.sources.downloads import parse_csv_records, get_successful_downloads
from citydesk.sources.geojson import parse_feed_features
from citydesk.streaming.runner import process_pending_batches


@dataclass(frozen=True)
class UpdateReport:
    batch_id: int
    rows_written: int


class _LiveTable:
    """A keyed table stored in ``work_dir/table``, next to its streaming query's checkpoint."""

    columns: str
    key: tuple[str, ...]

    def __init__(self, spark: SparkSession, work_dir: str):
        self.work_dir = work_dir
        changelog = BatchArchive(
            spark, f"{work_dir}/table", StructType.fromDDL(self.columns)
        )
        self._table = UpsertTable(changelog, self.key)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self._table.read()

    def _upsert(self, updates_df: DataFrame, batch_id: int) -> UpdateReport:
        return UpdateReport(batch_id, self._table.upsert(batch_id, updates_df))


class DailyDistrictCounts(_LiveTable):
    """New complaint counts per UTC day and district; the district is null if no area matches."""

    columns = "day date, district string, complaints bigint"
    key = ("day", "district")

    def update(self, queue_df: DataFrame, area_index: AreaIndex) -> list[UpdateReport]:
        """Update the counts with unprocessed rows from the queue stream."""
        counts_df = (
            area_index.locate(queue_df)
            .groupBy(utc_day(F.col("timestamp")).alias("day"), "area.district")
            .agg(F.count("*").alias("complaints"))
        )
        return process_pending_batches(counts_df, self.work_dir, self._upsert, "update")


class TopCategories(_LiveTable):
    """The three most mentioned categories of each subdistrict."""

    columns = "district string, subdistrict string, rank int, category string, mentions bigint"
    key = ("district", "subdistrict", "rank")

    def update(self, complaints_df: DataFrame) -> list[UpdateReport]:
        """Update the rankings with unprocessed complaints from the stream."""
        area_columns = ("district", "subdistrict")

        def upsert_rankings(counts_df: DataFrame, batch_id: int) -> UpdateReport:
            return self._upsert(leading_categories(counts_df, area_columns), batch_id)

        # Use complete output mode because ranks also depend on counts the batch did not change.
        return process_pending_batches(
            count_category_mentions(complaints_df, area_columns),
            self.work_dir,
            upsert_rankings,
            "complete",
        )


class FeedTicketStates(_LiveTable):
    """Each ticket's state, taken from its feed record with the latest ``last_activity``.

    Ties are broken by latest download, then latest feature. Stale polls never revert newer state.
    """

    columns = (
        "ticket_id string, state string, last_activity timestamp, "
        "first_seen timestamp, last_seen timestamp, sightings bigint"
    )
    key = ("ticket_id",)

    def update(self, downloads_df: DataFrame) -> list[UpdateReport]:
        """Upsert ticket states from unprocessed successful feed polls in the downloads stream."""
        last_activity = parse_export_time(F.col("last_activity")).alias("last_activity")
        latest_record = F.max(F.struct(last_activity, "file_id", "position", "state"))
        tickets_df = (
            parse_feed_features(downloads_df)
            .filter(F.col("ticket_id").isNotNull())
            .groupBy("ticket_id")
            .agg(
                latest_record["state"].alias("state"),
                latest_record["last_activity"].alias("last_activity"),
                F.min("fetched_at").alias("first_seen"),
                F.max("fetched_at").alias("last_seen"),
                F.count("*").alias("sightings"),
            )
        )
        return process_pending_batches(
            tickets_df, self.work_dir, self._upsert, "update"
        )


class ExportTicketStates(_LiveTable):
    """Each ticket's state, taken from the latest export snapshot that contains it."""

    columns = (
        "ticket_id string, state string, last_activity string, "
        "first_snapshot timestamp, last_snapshot timestamp"
    )
    key = ("ticket_id",)

    def update(self, downloads_df: DataFrame) -> list[UpdateReport]:
        """Upsert ticket states from unprocessed export files in the downloads stream.

        Records without an ID and empty files are grouped under a null ``ticket_id``, so a snapshot
        is recorded even if it contains no tickets.
        """
        records_df = parse_csv_records(
            get_successful_downloads(downloads_df, "export"),
            ["ticket_id", "state", "last_activity"],
            keep=["fetched_at"],
            keep_empty_files=True,
        )
        latest_record = F.max(F.struct("fetched_at", "last_activity", "state"))
        tickets_df = records_df.groupBy("ticket_id").agg(
            latest_record["state"].alias("state"),
            latest_record["last_activity"].alias("last_activity"),
            F.min("fetched_at").alias("first_snapshot"),
            latest_record["fetched_at"].alias("last_snapshot"),
        )
        return process_pending_batches(
            tickets_df, self.work_dir, self._upsert, "update"
        )

    def read(self) -> DataFrame:
        """Read the tickets, flagging those missing from the latest snapshot as ``withdrawn``.

        The flag is computed on read because storing it would rewrite every ticket per snapshot.
        """
        tickets_df = super().read()
        latest_snapshot = tickets_df.agg(F.max("last_snapshot")).scalar()
        valid_tickets_df = tickets_df.filter(F.col("ticket_id").isNotNull())
        return valid_tickets_df.withColumn(
            "withdrawn", F.col("last_snapshot") < latest_snapshot
        )
