"""Idempotent sinks that write one directory per micro-batch and overwrite it on replay."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from citydesk.operators.ranking import get_first_per_key
from citydesk.sources import filesystem
from citydesk.sources.files import create_empty_dataframe, write_parquet

# Marks a batch directory as a full snapshot, which supersedes all earlier batches.
_WHOLE = "_WHOLE"


@dataclass(frozen=True)
class BatchArchive:
    """Parquet batches stored under ``path/batch_id=<n>``. Readers see only completed batches."""

    spark: SparkSession
    path: str
    schema: StructType

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def batch_ids(self, marker: str = filesystem.COMPLETION_MARKER) -> list[int]:
        return filesystem.list_partition_numbers(
            self.spark, self.path, "batch_id", marker
        )

    def write(self, batch_id: int, df: DataFrame) -> int:
        """Write a batch and return its row count."""
        rows_written = write_parquet(
            df.select(self.schema.names), self.folder(batch_id)
        )
        filesystem.write_note(
            self.spark, f"{self.folder(batch_id)}/{filesystem.COMPLETION_MARKER}"
        )
        return rows_written

    def read(self, batch_ids: list[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), with ``batch_id`` as the last column."""
        schema = StructType([*self.schema, StructField("batch_id", LongType())])
        batch_ids = self.batch_ids() if batch_ids is None else batch_ids
        if not batch_ids:
            return create_empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self.folder, batch_ids))


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table of the latest row per key across a stream's change batches.

    Each batch writes only its changed rows. Every ``fold_every`` batches the table is compacted
    into a full snapshot instead, so readers never merge more than that many directories.
    """

    changes: BatchArchive
    key: tuple[str, ...]
    fold_every: int = 32

    def upsert(self, batch_id: int, df: DataFrame) -> int:
        """Upsert ``df``, which must contain one row per key."""
        previous_batch_ids = self._live_batches(before=batch_id)
        if len(previous_batch_ids) < self.fold_every:
            return self.changes.write(batch_id, df)
        updates_df = df.withColumn("batch_id", F.lit(batch_id))
        combined_df = self.changes.read(previous_batch_ids).unionByName(updates_df)
        rows_written = self.changes.write(batch_id, self._newest(combined_df))
        filesystem.write_note(
            self.changes.spark, f"{self.changes.folder(batch_id)}/{_WHOLE}"
        )
        return rows_written

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        live_batch_ids = self._live_batches()
        df = self.changes.read(live_batch_ids)
        return (self._newest(df) if len(live_batch_ids) > 1 else df).drop("batch_id")

    def _newest(self, df: DataFrame) -> DataFrame:
        return get_first_per_key(df, self.key, [-F.col("batch_id")])

    def _live_batches(self, before: float = float("inf")) -> list[int]:
        start_batch_id = max(
            (n for n in self.changes.batch_ids(_WHOLE) if n < before), default=0
        )
        return [n for n in self.changes.batch_ids() if start_batch_id <= n < before]
