"""Readers and writers for Parquet, CSV and JSON files on any Spark-supported file system.

Writers overwrite their target by default and return the row count observed during the write.
"""

import csv
import re
from collections.abc import Callable, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from citydesk.functions.columns import named
from citydesk.settings import MAX_BATCH_BYTES

# Spark's default format truncates to milliseconds and depends on the session time zone.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Quotes are escaped by doubling, not with a backslash, and quoted fields may span lines.
_CSV_READ_OPTIONS = {"header": True, "escape": '"', "multiLine": True}
_CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    **_TIMESTAMP_OPTIONS,
}

_NESTED_TYPES = (ArrayType, MapType, StructType)


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame whose plan lets the optimizer eliminate joins against it."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read Parquet. An explicit schema avoids the schema inference job."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def stream_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream the Parquet files at or below ``path`` in size-limited micro-batches."""
    # The file source requires a directory unless given a glob; this glob matches only `path`.
    parent, slash, name = path.rstrip("/").rpartition("/")
    return (
        spark.readStream.schema(schema)
        .options(
            recursiveFileLookup=True, maxBytesPerTrigger=MAX_BATCH_BYTES.get(spark)
        )
        # By default, Spark skips files more than a week older than the newest file seen.
        .option("maxFileAge", "36500d")
        .parquet(f"{parent}{slash}{{{name}}}")
    )


def read_csv_inferred(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read CSV files with a header, inferring the schema in an extra pass."""
    return spark.read.options(
        **{**_CSV_READ_OPTIONS, "inferSchema": True, **options}
    ).csv(path)


def read_csv_multiline(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | None = None,
    **options,
) -> DataFrame:
    """Read CSV files that share a header, by default as strings and dropping malformed records.

    Multiline CSV files are not splittable, so convert them to Parquet before any further
    processing.
    """
    defaults = {**_CSV_READ_OPTIONS, "mode": "DROPMALFORMED", "enforceSchema": False}
    return spark.read.options(**{**defaults, **options}).csv(path, schema)


def read_csv_by_name(
    spark: SparkSession, path: str, column_names: Sequence[str]
) -> DataFrame:
    """Read ``column_names`` as strings from CSV files whose headers may differ.

    Records that do not match their file's header are dropped. Missing columns are null, and
    duplicate header names resolve to the first one. Files with the same header are read together.
    """
    files_by_header_df = (
        spark.read.text(path)
        .filter((F.col("_metadata.file_block_start") == 0) & (F.col("value") != ""))
        .select(
            "_metadata.file_path",
            "value",
            F.monotonically_increasing_id().alias("line_no"),
        )
        .groupBy("file_path")
        .agg(F.min_by("value", "line_no").alias("first_line"))
        .groupBy("first_line")
        .agg(F.collect_list("file_path"))
    )

    def read_file_group(first_line: str, uris: list[str]) -> DataFrame:
        paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri)) for uri in uris]
        header = next(csv.reader([first_line]))
        if first_line.count('"') % 2:
            header = list(read_csv_multiline(spark, paths[0], header=False).first())
        positional_schema = StructType(
            [StructField(str(i), StringType()) for i in range(len(header))]
        )
        records_df = read_csv_multiline(
            spark, paths, positional_schema, enforceSchema=True
        )
        return records_df.select(
            [
                str(header.index(name)) if name in header else F.lit(None)
                for name in column_names
            ]
        )

    empty_df = create_empty_dataframe(
        spark, StructType([StructField(name, StringType()) for name in column_names])
    )
    return reduce(
        DataFrame.union,
        [read_file_group(*group) for group in files_by_header_df.collect()],
        empty_df,
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv` using ``schema``, failing on malformed records.

    CSV does not distinguish null from the empty string. An empty field becomes an empty string in
    a non-nullable string column and null otherwise.
    """
    flat_schema = StructType(
        [
            (
                StructField(f.name, StringType())
                if isinstance(f.dataType, _NESTED_TYPES)
                else f
            )
            for f in schema
        ]
    )
    raw_df = read_csv_multiline(
        spark, path, flat_schema, mode="FAILFAST", **_TIMESTAMP_OPTIONS
    )
    return raw_df.select(
        [_parse_csv_field(f).alias(f.name, metadata=f.metadata) for f in schema]
    )


def _parse_csv_field(field: StructField) -> Column:
    value = named(field.name)
    if isinstance(field.dataType, _NESTED_TYPES):
        return F.from_json(value, field.dataType)
    if isinstance(field.dataType, StringType) and not field.nullable:
        return F.coalesce(value, F.lit(""))
    return value


def read_json(
    spark: SparkSession, path: str | list[str], schema: StructType | None = None
) -> DataFrame:
    """Read JSON Lines, failing on malformed records."""
    return spark.read.json(path, schema, mode="FAILFAST")


def serialize_nested_columns(rows: DataFrame) -> DataFrame:
    """Serialize array, map and struct columns to JSON for sinks that support only scalar types."""
    nested_columns = [
        f.name for f in rows.schema if isinstance(f.dataType, _NESTED_TYPES)
    ]
    return rows.withColumns({name: F.to_json(named(name)) for name in nested_columns})


def _write_and_count(rows: DataFrame, save: Callable[[DataFrameWriter], None]) -> int:
    observation = Observation()
    save(rows.observe(observation, F.count("*").alias("rows")).write)
    return observation.get["rows"]


def write_parquet(
    rows: DataFrame, path: str, mode: str = "overwrite", **options
) -> int:
    """Write Parquet, passing ``options`` to ``DataFrameWriter.save``."""
    return _write_and_count(
        rows, lambda writer: writer.save(path, "parquet", mode, **options)
    )


def write_csv(rows: DataFrame, path: str, mode: str = "overwrite", **options) -> int:
    """Write UTF-8 CSV with a header, preserving whitespace and encoding nested columns as JSON."""
    rows = serialize_nested_columns(rows)
    write_options = {**_CSV_WRITE_OPTIONS, **options}
    if len(rows.columns) == 1:
        # A single unquoted empty field would produce a blank line, which readers skip.
        write_options["quoteAll"] = True
    return _write_and_count(
        rows, lambda writer: writer.save(path, "csv", mode, **write_options)
    )


def write_json(rows: DataFrame, path: str, mode: str = "overwrite", **options) -> int:
    """Write UTF-8 JSON Lines, keeping null fields and leaving non-ASCII characters unescaped."""
    write_options = {"ignoreNullFields": False, **_TIMESTAMP_OPTIONS, **options}
    return _write_and_count(
        rows, lambda writer: writer.save(path, "json", mode, **write_options)
    )


def write_parquet_and_csv(rows: DataFrame, output_dir: str) -> int:
    """Overwrite ``output_dir/parquet`` for downstream jobs and ``output_dir/csv`` for manual use.

    The CSV is written from the Parquet output, so ``rows`` is computed only once.
    """
    write_parquet(rows, f"{output_dir}/parquet")
    parquet_df = read_parquet(rows.sparkSession, f"{output_dir}/parquet", rows.schema)
    return write_csv(parquet_df, f"{output_dir}/csv")
