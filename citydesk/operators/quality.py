"""Single-pass data profiling for tables and raw CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citydesk.functions.columns import literal_array, named, quote_identifier
from citydesk.functions.csv_text import csv_lines
from citydesk.functions.text import empty_to_null


def count_nulls(df: DataFrame) -> DataFrame:
    """Return a single row with a ``<column>_null_count`` for every column."""
    return df.agg(
        *[
            F.count_if(named(name).isNull()).alias(f"{name}_null_count")
            for name in df.columns
        ]
    )


def _count_per_column(
    df: DataFrame, sql_template: str, output_column: str
) -> DataFrame:
    """Return one row per column with the count of ``sql_template``, where ``{}`` is the column."""
    count_exprs = ", ".join(
        f"count({sql_template.format(quote_identifier(column))})"
        for column in df.columns
    )
    return (
        df.selectExpr("count(*) AS row_count", f"array({count_exprs}) AS counts")
        .select("row_count", F.posexplode("counts").alias("position", output_column))
        .withColumn(
            "column_name", literal_array(df.columns, "string")[F.col("position")]
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type, and null and non-null counts."""
    data_types = literal_array([data_type for _, data_type in df.dtypes], "string")
    return _count_per_column(df, "{}", "non_null").select(
        "column_name",
        "position",
        data_types[F.col("position")].alias("data_type"),
        "row_count",
        "non_null",
        (F.col("row_count") - F.col("non_null")).alias("null_count"),
    )


def count_non_empty_values(df: DataFrame) -> DataFrame:
    """Return one row per column with the number of values that are neither null nor empty."""
    counts = _count_per_column(df, "nullif(string({}), '')", "filled")
    return counts.select("column_name", "row_count", "filled")


def _parse_lines_with_header(files: DataFrame) -> DataFrame:
    """Explode CSV files into one row per line. ``record`` is null for headers and empty files."""
    lines = files.withColumn("lines", csv_lines(F.col("body"))).drop("body")
    return (
        lines.withColumn("header", F.get("lines", 0))
        .select("*", F.posexplode_outer("lines").alias("line_no", "line"))
        .withColumn("record", F.when(F.col("line_no") > 0, F.col("line")))
    )


def count_csv_records_by_validity(files: DataFrame) -> DataFrame:
    """Count records per ``fetched_at`` by whether their field count matches the file's header."""
    field_count_diff = F.array_size("record") - F.array_size("header")
    is_multiline = F.concat_ws("", "record").contains("\n")
    return (
        _parse_lines_with_header(files)
        .groupBy(F.col("fetched_at").alias("snapshot_ts"))
        .agg(
            F.count("record").alias("records"),
            F.count_if(field_count_diff == 0).alias("well_formed"),
            F.count_if(field_count_diff < 0).alias("too_few"),
            F.count_if(field_count_diff > 0).alias("too_many"),
            F.count_if((field_count_diff == 0) & is_multiline).alias("multi_line"),
        )
    )


def infer_csv_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each column's values across all files of a dataset.

    The types are integer, double, date and string. A column without values defaults to string.
    """
    value = F.col("value")
    values = (
        _parse_lines_with_header(files)
        .filter(F.size("line") == F.size("header"))
        .select(
            "dataset", "record", F.posexplode("header").alias("place", "column_name")
        )
        .withColumn("value", empty_to_null(F.get("record", "place")))
    )
    is_integer = value.rlike(r"\A[+-]?\d++\z")
    is_decimal = value.rlike(r"\A[+-]?(?:\d++\.?\d*+|\.\d++)\z")
    is_date = (
        F.when(value.rlike(r"\A\d{4}-\d\d-\d\d\z"), value).try_cast("date").isNotNull()
    )
    inferred_type = (
        F.when(F.count(value) == 0, "string")
        .when(F.every(is_integer), "integer")
        .when(F.every(is_decimal), "double")
        .when(F.every(value.isNull() | is_date), "date")
        .otherwise("string")
    )
    return values.groupBy("dataset", "column_name").agg(
        inferred_type.alias("inferred_type"), F.count(value).alias("non_null")
    )
