"""Helpers for the downloads table: one row per attempt, with the full file content in ``body``."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from citydesk.functions.csv_text import (
    csv_header,
    read_columns,
    deduplicate_column_names,
)
from citydesk.operators.joins import lookup_join
from citydesk.operators.ranking import add_row_numbers

HTTP_OK = 200

# Sort key for ordering CSV records across files.
FILE_ORDER = ("file_id", "record_no")
_RECORD_NO = StructField("record_no", IntegerType())

# Cap on columns per table, since column names are part of the query plan. Files that together
# exceed it are assumed not to belong to the same dataset.
TABLE_COLUMNS = 2_000


def read_files_as_downloads(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """Read text files as downloads of ``dataset``, assigning file IDs in path order."""
    files_df = spark.read.format("binaryFile").load(path)
    file_ids_df = add_row_numbers(files_df.select("path"), [], ["path"], "file_id")
    return lookup_join(files_df, file_ids_df, ["path"]).select(
        "file_id",
        F.lit(dataset).alias("dataset"),
        F.col("modificationTime").alias("fetched_at"),
        F.lit(HTTP_OK).alias("status"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
    )


def is_successful_download() -> Column:
    """Check whether a download returned HTTP 200 with a body. Never evaluates to null."""
    status = F.col("status")
    return status.isNotNull() & (status == HTTP_OK) & F.col("body").isNotNull()


def get_successful_downloads(downloads_df: DataFrame, *datasets: str) -> DataFrame:
    """Return the successful downloads of the given datasets."""
    return downloads_df.filter(
        F.col("dataset").isin(*datasets) & is_successful_download()
    )


def get_latest_fetch_times(files_df: DataFrame, count: int) -> list[Column]:
    """Return the latest ``count`` distinct ``fetched_at`` values, newest first, padded with nulls.

    The values are returned as literals so that filters on them are pushed down to the scan.
    """
    fetch_times_df = files_df.select(
        F.unix_micros("fetched_at").alias("micros")
    ).distinct()
    latest_micros = [
        row.micros
        for row in fetch_times_df.orderBy(F.desc("micros")).limit(count).collect()
    ]
    padded_micros = latest_micros + [None] * (count - len(latest_micros))
    return [
        F.timestamp_micros(F.lit(micros).cast("bigint")) for micros in padded_micros
    ]


def get_latest_snapshot(files_df: DataFrame) -> DataFrame:
    """Return all files with the latest ``fetched_at``."""
    (latest_fetch_time,) = get_latest_fetch_times(files_df, 1)
    return files_df.filter(F.col("fetched_at") == latest_fetch_time)


def infer_csv_layout(files_df: DataFrame) -> tuple[list[str], DataFrame]:
    """Return the CSV column names in first-seen order, and the files with a ``fits`` flag added.

    Duplicate names within a header are preserved. All files fit if the merged schema has at most
    ``TABLE_COLUMNS`` columns. Otherwise, the most common columns are selected, with ties broken by
    narrowest header. Files with any other column are flagged as not fitting, so that malformed
    files cannot block ingestion of the rest.
    """
    headers_df = files_df.select("file_id", csv_header(F.col("body")).alias("header"))
    exploded_header = F.posexplode_outer("header").alias("place", "name")
    names_df = headers_df.select(
        "file_id", F.size("header").alias("width"), exploded_header
    ).dropna()
    occurrence = F.row_number().over(
        Window.partitionBy("file_id", "name").orderBy("place")
    )
    names_df = names_df.withColumn("repeat", occurrence)

    def get_most_common_columns(df: DataFrame, limit: int) -> DataFrame:
        sort_key = F.struct(-F.count("*"), F.min("width")).alias("usualness")
        first_seen = F.min(F.struct("file_id", "place")).alias("first_seen")
        column_stats_df = df.groupBy("name", "repeat").agg(sort_key, first_seen)
        return column_stats_df.orderBy("usualness", "first_seen").limit(limit)

    columns = get_most_common_columns(names_df, TABLE_COLUMNS + 1).collect()
    flagged_df = files_df.withColumn("fits", F.lit(True))
    if len(columns) > TABLE_COLUMNS:
        common_columns_df = F.broadcast(
            get_most_common_columns(names_df, TABLE_COLUMNS)
        )
        rare_columns_df = names_df.join(common_columns_df, ["name", "repeat"], "anti")
        rejected_files_df = rare_columns_df.select(
            "file_id", F.lit(False).alias("fits")
        ).distinct()
        columns = get_most_common_columns(
            names_df.join(rejected_files_df, "file_id", "anti"), TABLE_COLUMNS
        ).collect()
        flagged_df = lookup_join(files_df, rejected_files_df, ["file_id"]).fillna(
            {"fits": True}
        )
    return [
        row.name for row in sorted(columns, key=lambda row: row.first_seen)
    ], flagged_df


def parse_csv_records(
    files_df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    keep_empty_files: bool = False,
) -> DataFrame:
    """Parse CSV files into one row per well-formed record, matching ``columns`` by header name.

    Values remain strings; empty fields and missing columns are null. ``keep`` lists columns of
    ``files_df`` to prepend and may include ``record_no``, the 1-based index among a file's
    well-formed records. With ``keep_empty_files``, a file without records yields one row of nulls.
    Records are emitted in small batches regardless of file size.
    """
    passthrough_columns = [name for name in keep if name != "record_no"]
    fields = [
        files_df.schema[name] if name in passthrough_columns else _RECORD_NO
        for name in keep
    ]
    fields += [
        StructField(name, StringType()) for name in deduplicate_column_names(columns)
    ]
    schema = StructType(fields).toNullable()

    def parse_file(file_row: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        def build_batch(
            record_numbers: pa.Array, values: list[pa.Array]
        ) -> pa.RecordBatch:
            passthrough_arrays = {
                name: pa.repeat(file_row[name][0], len(record_numbers))
                for name in passthrough_columns
            }
            return pa.record_batch(
                [passthrough_arrays.get(name, record_numbers) for name in keep]
                + values,
                schema.names,
            )

        record_count = 0
        for values in read_columns(file_row["body"][0].as_py() or "", columns):
            first_record_no = record_count + 1
            record_count = record_count + len(values[0])
            yield build_batch(
                pa.array(range(first_record_no, record_count + 1), pa.int32()), values
            )
        if keep_empty_files and not record_count:
            yield build_batch(
                pa.nulls(1, pa.int32()), [pa.nulls(1, pa.string())] * len(columns)
            )

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                yield from parse_file(batch.slice(row_index, 1))

    return files_df.select("body", *passthrough_columns).mapInArrow(parse_files, schema)
