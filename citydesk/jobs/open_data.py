"""Ingest the city's open datasets, writing each as both Parquet and CSV."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from citydesk.functions.columns import named
from citydesk.jobs.concurrency import run_concurrently
from citydesk.jobs.reporting import log, reported
from citydesk.sources.downloads import (
    infer_csv_layout,
    parse_csv_records,
    get_successful_downloads,
    is_successful_download,
)
from citydesk.sources.files import write_parquet, write_parquet_and_csv

# Row number column found in some monthly traffic files; excluded from the output.
ROW_NUMBER_COLUMN = "No"

# Column metadata key that holds the original name of a renamed column.
SOURCE_NAME = "source_name"

FAILED = "failed_download"
UNRELATED = "unrelated_columns"

# Base schema of the combined traffic counts. Extra columns from monthly files are appended.
MONTHLY_TRAFFIC = StructType(
    [
        StructField(name, StringType())
        for name in (
            "survey_date",
            "junction",
            "time_band",
            "cars",
            "trucks",
            "buses",
            "note",
        )
    ]
)


@dataclass(frozen=True)
class TrafficReport:
    files_loaded: int
    downloads_skipped: int
    rows_written: int


def _parse_records(files_df: DataFrame, columns: list[str]) -> DataFrame:
    records_df = parse_csv_records(files_df.filter("fits"), columns)
    return records_df.select(
        [
            named(name).alias(
                name, metadata={} if name == source_name else {SOURCE_NAME: source_name}
            )
            for name, source_name in zip(records_df.columns, columns)
        ]
    )


def _to_rejected_files(files_df: DataFrame, reason: str) -> DataFrame:
    return files_df.select(
        "file_id", "dataset", "fetched_at", "status", F.lit(reason).alias("reason")
    )


def land_open_data(
    downloads_df: DataFrame,
    stations_df: DataFrame,
    lights_df: DataFrame,
    output_dir: str,
) -> dict[str, StructType]:
    """Overwrite the PM, traffic light, green space and waste datasets and return their schemas.

    Each is written to ``output_dir/<dataset>`` with its source values and column names. A duplicate
    column name (case-insensitive) is suffixed with its position, and the original is stored under
    the :data:`SOURCE_NAME` metadata key. Files that do not match a dataset's schema are listed in
    its ``skipped`` directory. A dataset with no successful download is left unchanged.
    """
    schemas = {}

    def land_table(name: str, df: DataFrame) -> None:
        rows_written = write_parquet_and_csv(df, f"{output_dir}/{name}")
        log.info("Landed %d rows of %s in %s", rows_written, name, output_dir)
        schemas[name] = df.schema

    def land_files(name: str, files_df: DataFrame) -> None:
        columns, files_df = infer_csv_layout(files_df)
        if columns:
            land_table(name, _parse_records(files_df, columns))
        write_parquet(
            _to_rejected_files(files_df.filter("not fits"), UNRELATED),
            f"{output_dir}/{name}/skipped",
        )

    run_concurrently(
        downloads_df.sparkSession,
        lambda: land_table("fact_pm", stations_df.drop("row_no")),
        lambda: land_table("fact_traffic", lights_df.drop("row_no")),
        lambda: land_files(
            "fact_green", get_successful_downloads(downloads_df, "green")
        ),
        lambda: land_files(
            "fact_waste", get_successful_downloads(downloads_df, "waste")
        ),
    )
    return schemas


def land_monthly_traffic(downloads_df: DataFrame, output_dir: str) -> TrafficReport:
    """Union the monthly traffic counts by column name and write them to ``output_dir``.

    Failed downloads and files with a mismatched schema are listed in ``output_dir/skipped``.
    Nothing is written if there are no valid files.
    """
    spark = downloads_df.sparkSession
    attempts_df = downloads_df.filter(F.col("dataset") == "traffic")
    is_successful = is_successful_download()
    attempt_count, (headers, files_df) = run_concurrently(
        spark,
        attempts_df.count,
        lambda: infer_csv_layout(attempts_df.filter(is_successful)),
    )
    if files_df.filter("fits").isEmpty():
        return reported(TrafficReport(0, attempt_count, rows_written=0))
    extra_columns = [name for name in headers if name != ROW_NUMBER_COLUMN]
    for name in set(MONTHLY_TRAFFIC.names).intersection(extra_columns):
        extra_columns.remove(name)
    failed_df = _to_rejected_files(attempts_df.filter(~is_successful), FAILED)
    mismatched_df = _to_rejected_files(files_df.filter("not fits"), UNRELATED)
    rows_written, skipped_count = run_concurrently(
        spark,
        lambda: write_parquet_and_csv(
            _parse_records(files_df, MONTHLY_TRAFFIC.names + extra_columns), output_dir
        ),
        lambda: write_parquet(failed_df.union(mismatched_df), f"{output_dir}/skipped"),
    )
    return reported(
        TrafficReport(attempt_count - skipped_count, skipped_count, rows_written)
    )
