"""Loading cleaned complaints into the keyed complaint table."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from citydesk.jobs.concurrency import run_concurrently
from citydesk.jobs.reporting import reported
from citydesk.operators import keyed
from citydesk.operators.joins import LookupTable
from citydesk.operators.vocabulary import Vocabulary
from citydesk.schemas import COMPLAINT_STORE
from citydesk.sources.files import write_parquet
from citydesk.sources.keyed_table import KeyedTable

# Audit columns that record how a merge or a re-encoding affected each row.
ACTION = StructField("action", StringType())
CHANGED = StructField("changed", BooleanType())


@dataclass(frozen=True)
class LoadReport:
    rows_written: int
    rows_rejected: int


class AppendRejectedError(Exception):
    """Raised when a strict append would violate the table's constraints. No rows are appended."""


def complaint_table(
    spark: SparkSession,
    path: str,
    schema: StructType = COMPLAINT_STORE,
    starts_from: str | None = None,
) -> KeyedTable:
    """Return the complaint table at ``path``, which is created on the first write.

    Files are clustered by area and time so that dashboard filters skip most of them. Partitioning
    by district would prune files too, but skew from one dominant district and free-form names
    make it a poor partition key.
    """
    sort_columns = ("district", "subdistrict", "timestamp")
    return KeyedTable(
        spark, path, schema, sort_by=sort_columns, starts_from=starts_from
    )


def append_strict(
    table: KeyedTable, batch: DataFrame, violations_path: str
) -> LoadReport:
    """Append the whole batch, or write its violations and raise :class:`AppendRejectedError`."""
    violation_count = write_parquet(
        keyed.find_append_violations(batch, table.read()), violations_path
    )
    if violation_count:
        raise AppendRejectedError(
            f"The batch has {violation_count} violations, listed in {violations_path}"
        )
    return reported(LoadReport(table.append(batch), 0))


def append_new_tickets(
    table: KeyedTable, batch: DataFrame, rejects_path: str
) -> LoadReport:
    """Append valid tickets that are not in the table yet, leaving existing rows unchanged.

    Identical rows are deduplicated. Rows that fail validation, and all rows of a ticket with
    conflicting versions, are written to ``rejects_path`` with a ``reason``.
    """
    validation, new_rows = run_concurrently(
        table.spark,
        lambda: _BatchValidation(batch, F.lit(0)),
        lambda: table.without_stored(batch),
    )
    counts = run_concurrently(
        table.spark,
        lambda: table.append(validation.tickets(new_rows)),
        lambda: validation.write_rejects(rejects_path),
    )
    return reported(LoadReport(*counts))


def merge_tickets(table: KeyedTable, batch: DataFrame, rejects_path: str) -> LoadReport:
    """Upsert tickets atomically, replacing an existing row only with a strictly newer one.

    Only the existing keys and timestamps are read, and only changed rows are written. Rows that
    fail validation, and conflicting rows that tie for a ticket's latest timestamp, are written to
    ``rejects_path``. ``table.with_column(ACTION).read()`` shows whether each written row was
    inserted or updated.
    """
    key = keyed.KEY_COLUMN
    stored_at = F.col("stored_at")
    validation = _BatchValidation(batch, F.unix_micros("timestamp"))
    tickets = validation.tickets(batch)

    def write_changes() -> int:
        existing = table.read().select(key, F.col("timestamp").alias("stored_at"))
        timestamps = tickets.select(key, "timestamp").join(existing, key, "left")
        should_upsert = stored_at.isNull() | (F.col("timestamp") > stored_at)
        upserts = LookupTable(
            timestamps.filter(should_upsert).drop("timestamp"), [key], measure=True
        )
        action = F.when(stored_at.isNull(), "inserted").otherwise("updated")
        changes = upserts.join(tickets, "inner").withColumn(ACTION.name, action)
        superseded = upserts.table.dropna().withColumnRenamed("stored_at", "timestamp")
        return table.with_column(ACTION).append(changes, superseded)

    counts = run_concurrently(
        table.spark, write_changes, lambda: validation.write_rejects(rejects_path)
    )
    return reported(LoadReport(*counts))


def reindex(
    complaints: DataFrame, target: KeyedTable, vocabulary_path: str
) -> LoadReport:
    """Re-encode categories with a single vocabulary, overwrite ``target`` and save the vocabulary.

    ``target.with_column(CHANGED).read()`` shows which rows' category indices changed.
    """
    vocabulary = Vocabulary.fit(complaints)
    indices = F.col("numbers").cast("array<float>")
    reindexed = vocabulary.encode(complaints, into="numbers").withColumns(
        {
            "categories_idx": indices,
            "changed": ~indices.eqNullSafe(F.col("categories_idx")),
        }
    )
    rows_written = target.with_column(CHANGED).replace(reindexed)
    vocabulary.save(vocabulary_path)
    return reported(LoadReport(rows_written, 0))


class _BatchValidation:
    """Splits a batch into valid rows, deduplicated by ticket, and rejected rows."""

    def __init__(self, batch: DataFrame, precedence: Column):
        self._batch = batch
        self._broken_rule = keyed.get_first_violated_rule()
        duplicates = keyed.find_duplicate_tickets(
            batch.filter(self._broken_rule.isNull()), precedence
        )
        self._repeats = LookupTable(duplicates, [keyed.KEY_COLUMN], measure=True)
        self._leads = F.col("leading") == precedence

    def tickets(self, df: DataFrame) -> DataFrame:
        """Return the highest-precedence valid row per ticket in ``df``, a subset of the batch.

        Tickets whose highest-precedence rows conflict are excluded.
        """
        valid_rows = self._repeats.join(df.filter(self._broken_rule.isNull()))
        unique_rows = valid_rows.filter(F.col("leading").isNull()).select(df.columns)
        duplicate_rows = valid_rows.filter(~F.col("disputed") & self._leads).select(
            df.columns
        )
        return unique_rows.union(duplicate_rows.distinct())

    def write_rejects(self, path: str) -> int:
        """Write the distinct rejected rows with their ``reason`` and return the row count."""
        conflict_reason = F.when(F.col("disputed") & self._leads, "conflicting_rows")
        reason = F.coalesce(self._broken_rule, conflict_reason).alias("reason")
        flagged_rows = self._repeats.join(self._batch).select(
            *self._batch.columns, reason
        )
        return write_parquet(flagged_rows.dropna(subset="reason").distinct(), path)
