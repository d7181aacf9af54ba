"""JDBC access to the relational serving database.

The SQL is written for PostgreSQL and Apache Derby; only Derby is tested.
"""

import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Literal, NamedTuple, Self

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from citydesk.functions.columns import named
from citydesk.functions.times import from_utc_ntz, to_utc_ntz
from citydesk.workspace import is_local

URL_SETTING = "spark.citydesk.jdbc.url"

_SQL_TYPES = {
    "boolean": "BOOLEAN",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "date": "DATE",
    "timestamp": "TIMESTAMP",
}

_JDBC_BATCH_SIZE = 5_000
_MAX_LOAD_ATTEMPTS = 4

# Prevents concurrent writes in one application from racing to create the same schema.
_SCHEMA_LOCK = threading.Lock()


class _Dialect(NamedTuple):
    text_type: str
    rename_table: str
    key_helper: str = ""
    primary_key: str = "{}"


_POSTGRESQL = _Dialect("TEXT", "ALTER TABLE {} RENAME TO {}")

# Derby ignores trailing spaces in string comparisons, so the primary key includes the key length.
_DERBY = _Dialect(
    text_type="CLOB",
    rename_table="RENAME TABLE {} TO {}",
    key_helper=", key_length INTEGER NOT NULL GENERATED ALWAYS AS (LENGTH({}))",
    primary_key="{}, key_length",
)


def quote_name(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _quote_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


@dataclass(frozen=True)
class DatabaseTable:
    """A database table definition: qualified name, Spark schema and string primary key."""

    schema_name: str
    name: str
    columns: StructType
    key: str = "ticket_id"

    @property
    def sql_name(self) -> str:
        return f"{quote_name(self.schema_name)}.{quote_name(self.name)}"


@dataclass(frozen=True)
class Database:
    """JDBC client for parallel reads and atomic writes over at most ``connections`` connections.

    Arrays are stored as JSON strings, timestamps as UTC without a time zone, and NaN and infinities
    as null. Derby uses the JVM's time zone, so run it in UTC to avoid ambiguous DST timestamps.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Self:
        """Create a client for the database at ``spark.citydesk.jdbc.url``.

        If the URL is unset, a local session falls back to an embedded in-memory database, which
        remote executors would not be able to reach.
        """
        url = spark.conf.get(URL_SETTING, None)
        if not url and not is_local(spark):
            raise RuntimeError(
                f"Set {URL_SETTING} to a database that all executors can reach."
            )
        if not url:
            null_stream_method = "java.io.OutputStream.nullOutputStream"
            spark._jvm.System.setProperty(
                "derby.stream.error.method", null_stream_method
            )
        return cls(spark, url or "jdbc:derby:memory:citydesk;create=true")

    def read_query(self, query: str) -> DataFrame:
        """Push ``query`` down to the database and fetch only its result."""
        return _convert_utc_timestamps(self._reader().option("query", query).load())

    def read_table(self, table: DatabaseTable) -> DataFrame:
        """Read the full table, partitioned into key ranges with balanced row counts."""
        df = self._reader().jdbc(
            self.url, table.sql_name, predicates=self._key_ranges(table), properties={}
        )
        return _convert_utc_timestamps(df).select(
            [_from_database_column(column) for column in table.columns]
        )

    def write_table(
        self,
        rows: DataFrame,
        table: DatabaseTable,
        mode: Literal["append", "replace"] = "replace",
    ) -> int:
        """Append to or replace the table and return the number of rows written.

        A missing table is created with its primary key. Tasks load a staging table, which is then
        published in a single transaction. The write is therefore atomic, and a duplicate key fails
        it without changing the table.
        """
        if mode not in ("append", "replace"):
            raise ValueError(f"mode must be 'append' or 'replace', not {mode!r}")
        with self._staging_table(table) as staging:
            rows_written = self._fill(staging, rows)
            with self._transaction() as statement:
                if not _table_exists(statement, table):
                    key = self._dialect.primary_key.format(quote_name(table.key))
                    statement.execute(
                        f"ALTER TABLE {staging.sql_name} ADD PRIMARY KEY ({key})"
                    )
                    rename_template = self._dialect.rename_table
                    statement.execute(
                        rename_template.format(staging.sql_name, quote_name(table.name))
                    )
                else:
                    if mode == "replace":
                        statement.execute(f"TRUNCATE TABLE {table.sql_name}")
                    column_list = ", ".join(map(quote_name, table.columns.names))
                    select_sql = f"SELECT {column_list} FROM {staging.sql_name}"
                    statement.execute(
                        f"INSERT INTO {table.sql_name} ({column_list}) {select_sql}"
                    )
        return rows_written

    @contextmanager
    def _staging_table(self, table: DatabaseTable) -> Iterator[DatabaseTable]:
        """Yield a new table like ``table`` with no primary key; drop it on exit unless renamed."""
        staging = DatabaseTable(
            table.schema_name, f"staging_{uuid.uuid4().hex}", table.columns
        )
        definitions = ", ".join(map(self._column_definition, table.columns))
        definitions += self._dialect.key_helper.format(quote_name(table.key))
        self._create_schema_if_absent(table.schema_name)
        with self._transaction() as statement:
            statement.execute(f"CREATE TABLE {staging.sql_name} ({definitions})")
        try:
            yield staging
        finally:
            with self._transaction() as statement:
                if _table_exists(statement, staging):
                    statement.execute(f"DROP TABLE {staging.sql_name}")

    def _create_schema_if_absent(self, name: str) -> None:
        with _SCHEMA_LOCK, self._transaction() as statement:
            schemas = statement.getConnection().getMetaData().getSchemas(None, name)
            if not _has_catalog_entry(schemas, TABLE_SCHEM=name):
                statement.execute(f"CREATE SCHEMA {quote_name(name)}")

    def _fill(self, staging: DatabaseTable, rows: DataFrame) -> int:
        """Load every row into the staging table exactly once.

        Each task writes in one transaction, so a failed task leaves no rows. However, a task whose
        executor is lost just after committing is retried and inserts duplicates, which the row
        count check detects.
        """
        expected_count = rows.count()
        for _ in range(_MAX_LOAD_ATTEMPTS):
            self._insert(staging, rows)
            with self._transaction() as statement:
                if _count_rows(statement, staging) == expected_count:
                    return expected_count
                statement.execute(f"TRUNCATE TABLE {staging.sql_name}")
        raise RuntimeError(
            f"Tasks kept repeating rows in {_MAX_LOAD_ATTEMPTS} attempts to write them."
        )

    def _insert(self, table: DatabaseTable, rows: DataFrame) -> None:
        converted_df = rows.select(
            [_to_database_column(column) for column in table.columns]
        )
        # Repartition rather than coalesce, which would also reduce the upstream scan's parallelism.
        repartitioned_df = converted_df.repartition(self.connections, table.key)
        writer = repartitioned_df.write.option("batchsize", _JDBC_BATCH_SIZE)
        writer.jdbc(self.url, table.sql_name, "append", dict(self.properties))

    @property
    def _dialect(self) -> _Dialect:
        return _DERBY if self.url.startswith("jdbc:derby:") else _POSTGRESQL

    def _reader(self) -> DataFrameReader:
        options = {
            "url": self.url,
            "preferTimestampNTZ": True,
            "fetchsize": _JDBC_BATCH_SIZE,
        }
        return self.spark.read.format("jdbc").options(**options, **self.properties)

    @contextmanager
    def _transaction(self) -> Iterator:
        """Yield a JDBC statement in a transaction; commit on success and roll back on error."""
        properties = self.spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        driver_manager = self.spark._jvm.java.sql.DriverManager
        with closing(driver_manager.getConnection(self.url, properties)) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
                connection.commit()
            finally:
                connection.rollback()

    def _column_definition(self, column: StructField) -> str:
        spark_type = column.dataType.simpleString()
        if spark_type in _SQL_TYPES:
            sql_type = _SQL_TYPES[spark_type]
        elif "max_length" in column.metadata:
            # Some databases measure length in UTF-16 code units, and a character can take two.
            sql_type = f"VARCHAR({2 * column.metadata['max_length']})"
        else:
            sql_type = self._dialect.text_type
        is_required = not column.nullable and spark_type != "double"
        return (
            f"{quote_name(column.name)} {sql_type}{' NOT NULL' if is_required else ''}"
        )

    def _key_ranges(self, table: DatabaseTable) -> list[str]:
        """Build predicates that partition the table evenly, using one pass over its key index."""
        key = quote_name(table.key)
        with self._transaction() as statement:
            row_count = _count_rows(statement, table)
            lower_bounds = ["1 = 1"]
            while len(lower_bounds) < min(self.connections, row_count):
                boundary_key = _query_scalar(
                    statement,
                    f"SELECT {key} FROM {table.sql_name} WHERE {lower_bounds[-1]} ORDER BY {key} "
                    f"OFFSET {max(row_count // self.connections, 1)} ROWS FETCH FIRST 1 ROW ONLY",
                )
                lower_bounds.append(f"{key} >= {_quote_literal(boundary_key)}")
        return [
            f"{start} AND NOT ({end})"
            for start, end in pairwise([*lower_bounds, "1 = 0"])
        ]


def _query_scalar(statement, query: str) -> str:
    with closing(statement.executeQuery(query)) as result_set:
        result_set.next()
        return result_set.getString(1)


def _has_catalog_entry(result_set, **expected: str) -> bool:
    """Check a catalog result set for an exact match, since JDBC only filters it by pattern."""
    with closing(result_set):
        while result_set.next():
            if all(
                result_set.getString(name) == value for name, value in expected.items()
            ):
                return True
        return False


def _table_exists(statement, table: DatabaseTable) -> bool:
    catalog = statement.getConnection().getMetaData()
    tables = catalog.getTables(None, table.schema_name, table.name, None)
    return _has_catalog_entry(
        tables, TABLE_SCHEM=table.schema_name, TABLE_NAME=table.name
    )


def _count_rows(statement, table: DatabaseTable) -> int:
    return int(_query_scalar(statement, f"SELECT COUNT(*) FROM {table.sql_name}"))


def _to_database_column(column: StructField) -> Column:
    value = named(column.name)
    if isinstance(column.dataType, ArrayType):
        value = F.to_json(value)
    elif isinstance(column.dataType, TimestampType):
        value = to_utc_ntz(value)
    elif isinstance(column.dataType, DoubleType):
        value = F.when(F.abs(value) < float("inf"), value)
    return value.alias(column.name)


def _from_database_column(column: StructField) -> Column:
    value = named(column.name)
    if isinstance(column.dataType, ArrayType):
        value = F.from_json(value, column.dataType)
    return value.alias(column.name, metadata=column.metadata)


def _convert_utc_timestamps(rows: DataFrame) -> DataFrame:
    ntz_columns = [
        f.name for f in rows.schema if isinstance(f.dataType, TimestampNTZType)
    ]
    return rows.withColumns({name: from_utc_ntz(named(name)) for name in ntz_columns})
