"""Queries over downloaded files: export snapshots, live feed polls and open-data CSVs."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citydesk.jobs import export, open_data
from citydesk.jobs.feed import FeedArchive
from citydesk.jobs.snapshots import ExportSnapshots
from citydesk.operators import quality
from citydesk.operators.snapshot_diff import find_changed_tickets
from citydesk.schemas import COMPLAINT_EXPORT
from citydesk.sources import geojson
from citydesk.sources.downloads import (
    get_successful_downloads,
    get_latest_snapshot,
    get_latest_fetch_times,
)
from citydesk.sources.files import create_empty_dataframe, read_csv, read_parquet
from citydesk.sources.tables import read_table
from citydesk.workspace import make_unique_path


def _read_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_files")


def _read_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return get_successful_downloads(_read_downloads(spark, tables_dir), "export")


def snapshot_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store export downloads as timestamped snapshots and return a summary of each snapshot."""
    snapshots = ExportSnapshots(spark, make_unique_path(spark, "snapshots"))
    snapshots.store(_read_downloads(spark, tables_dir))
    return snapshots.summary().drop("snapshot")


def land_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the latest export snapshot's well-formed CSV records to Parquet and return them."""
    path = make_unique_path(spark, "landed-export")
    files = get_latest_snapshot(_read_export_files(spark, tables_dir))
    export.land_export(export.parse_export_records(files), path)
    return read_parquet(spark, path, COMPLAINT_EXPORT)


def audit_csv_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each export snapshot's well-formed records and the malformed ones ingestion drops."""
    return quality.count_csv_records_by_validity(_read_export_files(spark, tables_dir))


def snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the tickets added, removed or changed between the two latest export snapshots."""
    files = _read_export_files(spark, tables_dir)
    new_df, old_df = [
        export.parse_export_records(files.filter(F.col("fetched_at") == fetched_at))
        for fetched_at in get_latest_fetch_times(files, 2)
    ]
    return find_changed_tickets(old_df, new_df)


def ingest_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive feed payloads that are JSON objects and return every poll's validation status."""
    archive = FeedArchive(spark, make_unique_path(spark, "feed"))
    archive.ingest(_read_downloads(spark, tables_dir))
    return archive.polls().drop("folder")


def fetch_feed_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest archived payload as of each poll's timestamp, including failed polls."""
    polls = _read_downloads(spark, tables_dir).filter(F.col("dataset") == "feed")
    archive = FeedArchive(spark, make_unique_path(spark, "feed"))
    archive.ingest(polls)
    return archive.fetch(polls.select("fetched_at"))


def feed_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one row per GeoJSON feature in each valid feed poll."""
    return geojson.parse_feed_features(_read_downloads(spark, tables_dir)).drop(
        "fetched_at"
    )


def infer_csv_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer the data type of each column in the open-data CSV files."""
    datasets = ("green", "waste", "traffic", "directory")
    return quality.infer_csv_column_types(
        get_successful_downloads(_read_downloads(spark, tables_dir), *datasets)
    )


def union_monthly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union the monthly traffic counts by column name and write them as Parquet and CSV."""
    output_dir = make_unique_path(spark, "monthly-traffic")
    if not open_data.land_monthly_traffic(
        _read_downloads(spark, tables_dir), output_dir
    ).files_loaded:
        return create_empty_dataframe(spark, open_data.MONTHLY_TRAFFIC)
    return read_parquet(spark, f"{output_dir}/parquet", open_data.MONTHLY_TRAFFIC)


def land_open_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write four open datasets as Parquet and CSV, and count non-empty values per output column."""
    output_dir = make_unique_path(spark, "open-data")
    schemas = open_data.land_open_data(
        _read_downloads(spark, tables_dir),
        read_table(spark, tables_dir, "pm_stations"),
        read_table(spark, tables_dir, "traffic_lights"),
        output_dir,
    )

    def profile(
        dataset: str, file_format: str, reader: Callable[..., DataFrame]
    ) -> DataFrame:
        schema = schemas[dataset]
        source_names = {
            f.name: f.metadata[open_data.SOURCE_NAME]
            for f in schema
            if open_data.SOURCE_NAME in f.metadata
        }
        counts = quality.count_non_empty_values(
            reader(spark, f"{output_dir}/{dataset}/{file_format}", schema)
        )
        return counts.replace(source_names, subset="column_name").withColumns(
            {"dataset": F.lit(dataset), "format": F.lit(file_format)}
        )

    formats = (("parquet", read_parquet), ("csv", read_csv))
    return (
        reduce(
            DataFrame.union,
            [profile(dataset, *fmt) for dataset in schemas for fmt in formats],
        )
        .groupBy("dataset", "format", "column_name", "row_count")
        .agg(F.sum("filled").alias("filled"))
    )
