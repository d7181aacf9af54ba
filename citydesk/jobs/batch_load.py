"""End-to-end batch load from downloaded CSV files to the keyed complaint table."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampType

from citydesk.functions.times import iso_instant
from citydesk.jobs import export
from citydesk.jobs.complaint_store import append_new_tickets, complaint_table
from citydesk.jobs.reporting import log, reported
from citydesk.jobs.snapshots import ExportSnapshots
from citydesk.schemas import CLEAN_COMPLAINTS, COMPLAINT_EXPORT, LANDED_FILES
from citydesk.sources import filesystem
from citydesk.sources.files import read_csv_by_name, read_parquet

# Audit column that records the snapshot each ticket was loaded from.
SNAPSHOT_TS = StructField("snapshot_ts", TimestampType())


@dataclass(frozen=True)
class BatchLoadReport:
    snapshot: str | None = None
    snapshot_files: int = 0
    rows_landed: int = 0
    rows_cleaned: int = 0
    rows_stored: int = 0
    rows_rejected: int = 0


def load_latest_export(
    spark: SparkSession, downloads_path: str, work_dir: str, store_path: str
) -> BatchLoadReport:
    """Archive the downloaded snapshots, then land, clean and load the latest one.

    Writes ``snapshots``, ``landed``, ``cleaned``, ``vocabulary`` and ``rejected`` to ``work_dir``.
    A restarted run skips the stages already completed for the same snapshot. The load is
    idempotent: rerunning it adds no rows to the table at ``store_path``.
    """
    snapshots = ExportSnapshots(spark, f"{work_dir}/snapshots")
    snapshots.store(read_parquet(spark, downloads_path, LANDED_FILES))
    latest = snapshots.summary().filter("is_latest").first()
    if latest is None:
        return reported(BatchLoadReport())
    records = export.parse_export_records(snapshots.read(latest.snapshot))
    return _load_snapshot(records, latest.snapshot, latest.files, work_dir, store_path)


def backfill_snapshots(
    spark: SparkSession, csv_dir: str, store_path: str
) -> list[BatchLoadReport]:
    """Load each ``csv_dir/snapshot=<ISO time>`` folder that is not loaded yet, oldest first.

    A snapshot folder must appear atomically with all its CSV files. Its ``landed``, ``cleaned``,
    ``vocabulary`` and ``rejected`` outputs are written under ``store_path/_loads``, followed by a
    completion marker once its tickets are stored. An interrupted run resumes where it stopped
    without creating duplicates.
    """

    def list_snapshots(pattern: str) -> set[str]:
        paths = filesystem.matching(spark, pattern)
        return {path.rpartition("snapshot=")[2].partition("/")[0] for path in paths}

    loaded = list_snapshots(
        f"{store_path}/_loads/snapshot=*/{filesystem.COMPLETION_MARKER}"
    )
    reports = []
    for name in sorted(
        list_snapshots(f"{csv_dir}/snapshot=*") - loaded, key=iso_instant
    ):
        records = read_csv_by_name(
            spark, f"{csv_dir}/snapshot={name}", COMPLAINT_EXPORT.names
        )
        work_dir = f"{store_path}/_loads/snapshot={name}"
        reports.append(
            _load_snapshot(
                records, name, len(records.inputFiles()), work_dir, store_path
            )
        )
        filesystem.write_note(spark, f"{work_dir}/{filesystem.COMPLETION_MARKER}")
    return reports


def _load_snapshot(
    records: DataFrame, snapshot: str, file_count: int, work_dir: str, store_path: str
) -> BatchLoadReport:
    spark = records.sparkSession
    source = f"{snapshot} with {file_count} files"
    landed_path = f"{work_dir}/landed"
    cleaned_path = f"{work_dir}/cleaned"

    def land() -> int:
        return export.land_export(records, landed_path).row_count

    def clean() -> int:
        landed = read_parquet(spark, landed_path, COMPLAINT_EXPORT)
        return export.clean_export(
            landed, cleaned_path, f"{work_dir}/vocabulary"
        ).rows_written

    rows_landed = _run_stage_if_needed(spark, landed_path, source, land)
    rows_cleaned = _run_stage_if_needed(spark, cleaned_path, source, clean)
    cleaned = read_parquet(spark, cleaned_path, CLEAN_COMPLAINTS)
    load_report = append_new_tickets(
        complaint_table(spark, store_path).with_column(SNAPSHOT_TS),
        cleaned.withColumn(SNAPSHOT_TS.name, F.lit(iso_instant(snapshot))),
        f"{work_dir}/rejected",
    )
    counts = (
        rows_landed,
        rows_cleaned,
        load_report.rows_written,
        load_report.rows_rejected,
    )
    return reported(BatchLoadReport(snapshot, file_count, *counts))


def _run_stage_if_needed(
    spark: SparkSession, folder: str, source: str, write: Callable[[], int]
) -> int:
    """Run a stage unless it has already completed for ``source``, and return its row count.

    The completion marker is inside the output folder, so it is deleted when an overwrite starts.
    """
    marker_path = f"{folder}/{filesystem.COMPLETION_MARKER}"
    marker = json.loads(filesystem.read_text_file(spark, marker_path) or "{}")
    if marker.get("source") == source:
        log.info("%s is up to date", folder)
        return marker["rows"]
    row_count = write()
    filesystem.write_note(
        spark, marker_path, json.dumps({"source": source, "rows": row_count})
    )
    return row_count
