"""Queue-based pipeline for form submissions: intake, geotagging, classification and storage.

Queues are append-only. Each stage checkpoints its progress in its own ``work_dir``, so rows that
arrive during a run are picked up by the next one. Stages are stateless and idempotent: a replayed
batch overwrites its archive directory, and keyed appends skip existing keys.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from citydesk.functions.columns import all_of
from citydesk.jobs.concurrency import run_concurrently
from citydesk.models.classifier import Classifier
from citydesk.operators.ranking import get_first_per_key
from citydesk.operators.spatial import AreaIndex, build_match_rate_aggregates
from citydesk.schemas import (
    LOCATED_QUEUE,
    MAX_NAME_LENGTH,
    SUBMISSIONS,
    UNTAGGED_QUEUE,
    with_submission_id,
)
from citydesk.sources.batches import BatchArchive
from citydesk.sources.keyed_table import KeyedTable
from citydesk.streaming.runner import process_pending_batches

REQUIRED_POST_FIELDS = ("complaint", "image", "latitude", "longitude")


@dataclass(frozen=True)
class IntakeReport:
    batch_id: int
    posts_queued: int
    posts_set_aside: int


@dataclass(frozen=True)
class DrainReport:
    batch_id: int
    rows_taken: int


@dataclass(frozen=True)
class GeotagReport:
    batch_id: int
    records_processed: int
    records_with_valid_location: int
    location_match_rate: float


@dataclass(frozen=True)
class ClassifyReport:
    batch_id: int
    rows_scored: int
    rows_written: int


@dataclass(frozen=True)
class SubmissionsReport:
    intake: list[IntakeReport]
    geotag: list[GeotagReport]
    classify: list[ClassifyReport]


def get_batch_archive(
    spark: SparkSession, work_dir: str, schema: StructType
) -> BatchArchive:
    """Return the archive of batches processed by the stage that uses ``work_dir``."""
    return BatchArchive(spark, f"{work_dir}/archive", schema)


def ticket_id_for(submission_id: Column) -> Column:
    """Derive a unique, deterministic 18-character alphanumeric ticket ID from a submission ID.

    The first 13 characters are the ID in base 36, which prevents collisions and keeps each batch
    in a narrow key range. The last five are a checksum for detecting mistyped IDs.
    """
    checksum = F.upper(F.substring(F.md5(submission_id.cast("string")), 1, 5))
    return F.concat(F.lpad(F.conv(F.hex(submission_id), 16, 36), 13, "0"), checksum)


def _append_new_tickets(table: KeyedTable, batch_df: DataFrame) -> int:
    """Append tickets not yet in the table, deduplicated to the earliest row per key."""
    new_tickets_df = table.without_stored(batch_df.select(table.schema.names))
    return table.append(
        get_first_per_key(new_tickets_df, [table.key], ["timestamp", F.struct("*")])
    )


def intake(
    submissions_df: DataFrame, queue: KeyedTable, work_dir: str
) -> list[IntakeReport]:
    """Enqueue each complete submission exactly once, even with duplicate or late delivery.

    All submissions are archived as received; those missing a required field are also quarantined
    in ``work_dir/set_aside``.
    """
    archive = get_batch_archive(submissions_df.sparkSession, work_dir, SUBMISSIONS)
    quarantine = BatchArchive(
        submissions_df.sparkSession, f"{work_dir}/set_aside", SUBMISSIONS
    )
    is_complete = all_of(F.col(name).isNotNull() for name in REQUIRED_POST_FIELDS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> IntakeReport:
        _, quarantined_count = run_concurrently(
            batch_df.sparkSession,
            lambda: archive.write(batch_id, batch_df),
            lambda: quarantine.write(batch_id, batch_df.filter(~is_complete)),
        )
        tickets_df = batch_df.filter(is_complete).withColumns(
            {
                "ticket_id": ticket_id_for(F.col("submission_id")),
                "timestamp": F.col("submitted_at"),
            }
        )
        return IntakeReport(
            batch_id, _append_new_tickets(queue, tickets_df), quarantined_count
        )

    return process_pending_batches(submissions_df, work_dir, process_batch)


def drain(queue_df: DataFrame, work_dir: str) -> list[DrainReport]:
    """Archive all unprocessed rows from a queue stream."""
    archive = get_batch_archive(queue_df.sparkSession, work_dir, queue_df.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> DrainReport:
        return DrainReport(batch_id, archive.write(batch_id, batch_df))

    return process_pending_batches(queue_df, work_dir, process_batch)


def geotag(
    queue_df: DataFrame, area_index: AreaIndex, located_queue: KeyedTable, work_dir: str
) -> list[GeotagReport]:
    """Add district and subdistrict to complaints and append the matched ones to ``located_queue``.

    The archive also keeps unmatched complaints, with null area names.
    """
    archive = get_batch_archive(queue_df.sparkSession, work_dir, located_queue.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> GeotagReport:
        match_metrics = Observation()
        geotagged_df = area_index.locate(batch_df).select(*batch_df.columns, "area.*")
        observed_df = geotagged_df.observe(
            match_metrics, *build_match_rate_aggregates(F.col("district"))
        )
        archive.write(batch_id, observed_df)
        _append_new_tickets(
            located_queue,
            archive.read([batch_id]).filter(F.col("district").isNotNull()),
        )
        return GeotagReport(batch_id, **match_metrics.get)

    return process_pending_batches(queue_df, work_dir, process_batch)


def classify(
    located_df: DataFrame, classifier: Classifier, store: KeyedTable, work_dir: str
) -> list[ClassifyReport]:
    """Classify geotagged complaints, archive them and append new tickets to ``store``.

    Predicted labels longer than ``MAX_NAME_LENGTH`` are kept only in ``categories_idx``.
    """
    archive = get_batch_archive(located_df.sparkSession, work_dir, store.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> ClassifyReport:
        valid_categories = F.filter(
            "categories", lambda name: F.length(name) <= MAX_NAME_LENGTH
        )
        categorized_df = classifier.categorize(batch_df).withColumn(
            "categories", valid_categories
        )
        rows_scored = archive.write(batch_id, categorized_df)
        return ClassifyReport(
            batch_id, rows_scored, _append_new_tickets(store, archive.read([batch_id]))
        )

    return process_pending_batches(located_df, work_dir, process_batch)


def process_submissions(
    submissions_df: DataFrame,
    area_index: AreaIndex,
    classifier: Classifier,
    store: KeyedTable,
    work_dir: str,
) -> SubmissionsReport:
    """Run pending submissions through all stages into ``store``. Safe to rerun if interrupted.

    Both queues and each stage's checkpoint and archive are stored under ``work_dir``.
    """
    spark = submissions_df.sparkSession
    untagged_queue = KeyedTable(
        spark, f"{work_dir}/untagged", with_submission_id(UNTAGGED_QUEUE)
    )
    located_queue = KeyedTable(
        spark, f"{work_dir}/located", with_submission_id(LOCATED_QUEUE)
    )
    return SubmissionsReport(
        intake(submissions_df, untagged_queue, f"{work_dir}/intake"),
        geotag(
            untagged_queue.read_stream(),
            area_index,
            located_queue,
            f"{work_dir}/geotag",
        ),
        classify(
            located_queue.read_stream(), classifier, store, f"{work_dir}/classify"
        ),
    )
