"""Helpers for building small test tables and comparing results."""

import itertools
import json
import math
from datetime import UTC, datetime, timedelta
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citydesk.sources.tables import TABLE_SCHEMAS, table_path

RESOLVED = "เสร็จสิ้น"
NAN = float("nan")


def at(hours=0.0):
    """Return the timestamp ``hours`` hours after 2024-01-01 00:00 UTC."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts, treating missing keys as null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema.toNullable()))


def frame(spark, schema, rows):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema.toNullable())


def write_parquet_file(path, schema, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def write_tables(output_dir, **tables):
    """Write all input tables to ``output_dir`` and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet_file(output_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(output_dir)


def collect_rows(df, *columns):
    """Collect a DataFrame's rows as tuples, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def collect_sorted_values(df, column):
    return sorted((row[0] for row in collect_rows(df, column)), key=_sort_key)


def evaluate_column_function(spark, function, values, data_type="string"):
    """Apply a column function to ``values`` and return the results in input order."""
    df = frame(spark, f"place int, value {data_type}", list(enumerate(values)))
    return [
        result
        for _, result in sorted(collect_rows(df, "place", function(F.col("value"))))
    ]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def database(tables_dir):
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{table_path(tables_dir, name)}'"
        )
    return connection


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 2, [_sort_key(item) for item in value]
    if value is None:
        return 0, 0
    return (1, 0) if value != value else (2, value)


def _values_equal(left, right):
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected):
    """Assert that rows match in any order. NaN equals NaN, and doubles use a relative tolerance."""
    row_lists = [
        data if isinstance(data, list) else collect_rows(data)
        for data in (actual, expected)
    ]
    actual, expected = [
        sorted(map(_normalize_value, rows), key=_sort_key) for rows in row_lists
    ]
    assert (
        next((pair for pair in zip(actual, expected) if not _values_equal(*pair)), None)
        is None
    )
    assert len(actual) == len(expected)


class Stopped(Exception):
    """Raised to simulate a killed job."""


def inject_failure(target, attribute, call=1):
    """Return a context manager that patches ``target.attribute`` to raise ``Stopped`` on call number ``call``."""
    original = getattr(target, attribute)
    call_counter = itertools.count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise Stopped
        return original(*args, **kwargs)

    return mock.patch.object(target, attribute, fail_on_nth_call)


def make_export_row(ticket_id="T-1", **changes):
    return {
        "ticket_id": ticket_id,
        "type": "{road}",
        "comment": "a hole",
        "photo": "before.jpg",
        "photo_after": "after.jpg",
        "coords": "100.5,13.75",
        "district": "North",
        "subdistrict": "Hill",
        "state": RESOLVED,
        "last_activity": "2024-01-01 10:00:00+00",
        "reported_at": "2024-01-01 00:00:00+00",
        **changes,
    }


def complaint(ticket_id="T-1", **changes):
    return {
        "ticket_id": ticket_id,
        "complaint": "a hole",
        "timestamp": at(),
        "image": "before.jpg",
        "image_after": "after.jpg",
        "latitude": 0.5,
        "longitude": 0.5,
        "district": "North",
        "subdistrict": "Hill",
        "categories": ["road"],
        "categories_idx": [0.0],
        **changes,
    }


def make_download_row(file_id, body, dataset="export", hour=0, status=200):
    return file_id, dataset, at(hour), status, body


def box(west, south, east, north):
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def polygon(*rings):
    return json.dumps({"type": "Polygon", "coordinates": rings})


def multi_polygon(*polygons):
    return json.dumps({"type": "MultiPolygon", "coordinates": polygons})
