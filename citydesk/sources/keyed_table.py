"""A keyed Parquet table that stays readable and duplicate-free if a job is interrupted."""

import dataclasses
import uuid
from bisect import bisect_left
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from citydesk.operators.sizing import is_broadcastable_by_estimate
from citydesk.settings import MAX_BROADCAST_BYTES
from citydesk.sources import filesystem
from citydesk.sources.files import (
    create_empty_dataframe,
    read_parquet,
    stream_parquet,
    write_parquet,
)

# Sidecar directories for a load's key index and tombstones. Spark skips underscore-prefixed names.
_KEYS, _SUPERSEDED = "_keys", "_superseded"

# Merge factor: the number of loads per sorted key index, and of indexes per next-level index.
LOADS_PER_INDEX = 8

_BYTES_PER_HASHED_KEY = 48


@dataclasses.dataclass(frozen=True)
class KeyedTable:
    """A single-writer table stored as plain Parquet under ``path/version=<v>/load=<n>``.

    Appends are staged and then moved into the current version. Spark's append mode is unsafe here:
    it commits the completed task files that a killed job left in ``_temporary``, duplicating their
    rows. Replacing the table creates a new version, committed by writing its completion marker.
    Earlier versions are retained for in-flight readers.

    Each write is range-partitioned by ``sort_by``, so filters on those columns skip most files.

    ``starts_from`` is the path of an existing Parquet table whose rows this table includes until
    it is first replaced. This acts as a zero-copy clone; the source table is never modified.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: str = "ticket_id"
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    starts_from: str | None = None

    def with_column(self, field: StructField) -> Self:
        """Return this table with ``field`` added to its schema; it is null in files that lack it."""
        return dataclasses.replace(self, schema=StructType([*self.schema, field]))

    def exists(self) -> bool:
        return bool(self._paths(self._current_folder()))

    def read(self) -> DataFrame:
        """Return the current snapshot, or an empty DataFrame if nothing has been written."""
        version_dir = self._current_folder()
        source_dfs = [
            read_parquet(self.spark, path, self.schema)
            for path in self._paths(version_dir)
        ]
        if not source_dfs:
            return create_empty_dataframe(self.spark, self.schema)
        rows = reduce(
            DataFrame.union, [df.select(self.schema.names) for df in source_dfs]
        )
        if (tombstones_df := self._superseded(version_dir)) is None:
            return rows
        tombstones_df = (
            F.broadcast(tombstones_df)
            if is_broadcastable_by_estimate(tombstones_df)
            else tombstones_df
        )
        return rows.join(tombstones_df, tombstones_df.columns, "left_anti").select(
            self.schema.names
        )

    def read_stream(self) -> DataFrame:
        """Stream an append-only table, such as a queue."""
        version_dir = self._current_folder()
        if (
            version_dir != self._version_folder(0)
            or self._superseded(version_dir) is not None
        ):
            raise ValueError(
                f"{self.path} was replaced, so a stream would get its rows again."
            )
        filesystem.make_directory(self.spark, version_dir)
        return stream_parquet(self.spark, version_dir, self.schema)

    def append(self, rows: DataFrame, tombstones_df: DataFrame | None = None) -> int:
        """Append rows with unique, new keys and return the row count. Empty input creates no load.

        Stored rows that match a row of ``tombstones_df`` on all its columns are logically deleted
        in the same commit, so their keys can be reused. Readers exclude them with a broadcast anti
        join, and the table is compacted once the tombstones are too large to broadcast.
        """
        version_dir = self._current_folder()
        staging_dir = f"{self.path}/_staging/{uuid.uuid4().hex}"
        rows_written = self._write(rows, staging_dir)
        filesystem.make_directory(self.spark, version_dir)
        if not rows_written:
            filesystem.delete_staging_dir(self.spark, staging_dir)
            return 0
        load_id = self.next_load()
        if (span := _index_span(load_id + 1)) > 1:
            prior_key_dirs = self._key_folders(version_dir, load_id + 1 - span, load_id)
            self._write_index([*prior_key_dirs, staging_dir], staging_dir)
        if tombstones_df is not None:
            write_parquet(tombstones_df, f"{staging_dir}/{_SUPERSEDED}")
        filesystem.rename(self.spark, staging_dir, f"{version_dir}/load={load_id}")
        if tombstones_df is not None and not is_broadcastable_by_estimate(
            self._superseded(version_dir)
        ):
            self.compact()
        return rows_written

    def next_load(self) -> int:
        """Return the next load ID. IDs are contiguous, so a binary search avoids listing loads."""
        version_dir, end = self._current_folder(), 1

        def is_unused(load_id: int) -> bool:
            return not filesystem.exists(self.spark, f"{version_dir}/load={load_id}")

        while not is_unused(end - 1):
            end *= 2
        return bisect_left(range(end), True, end // 2, end - 1, key=is_unused)

    def append_new(self, rows: DataFrame) -> int:
        """Idempotently append the rows whose keys are not yet stored. Input keys must be unique."""
        return self.append(self.without_stored(rows))

    def without_stored(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose keys are not yet in the table.

        The number of key directories read is logarithmic in the number of loads, and the sorted
        indexes are pruned to the input's key range. If the input is small enough, its keys are
        broadcast in a semi join to avoid shuffling the stored keys.
        """
        version_dir = self._current_folder()
        key_col = F.col(self.key)
        key_dirs = [
            *self._key_folders(version_dir, 0, self.next_load()),
            *self._original(version_dir),
        ]
        if not key_dirs:
            return rows
        size_bytes = F.sum(
            F.octet_length(key_col.cast("string")) + _BYTES_PER_HASHED_KEY
        )
        min_key, max_key, size_bytes = rows.agg(
            F.min(key_col), F.max(key_col), size_bytes
        ).first()
        stored_keys_df = self._keys(key_dirs).filter(key_col.between(min_key, max_key))
        if (size_bytes or 0) < MAX_BROADCAST_BYTES.get(self.spark):
            stored_keys_df = F.broadcast(
                stored_keys_df.join(
                    F.broadcast(rows.select(key_col)), self.key, "left_semi"
                )
            )
        return rows.join(stored_keys_df, self.key, "left_anti").select(rows.columns)

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table with ``rows``, which may be derived from its current contents."""
        version = (
            max(
                filesystem.list_partition_numbers(self.spark, self.path, "version"),
                default=0,
            )
            + 1
        )
        version_dir = self._version_folder(version)
        rows_written = self._write(rows, f"{version_dir}/load=0")
        self._write_index([f"{version_dir}/load=0"], f"{version_dir}/load=0")
        filesystem.write_note(
            self.spark, f"{version_dir}/{filesystem.COMPLETION_MARKER}"
        )
        return rows_written

    def compact(self) -> int:
        """Compact all appends into a new version, dropping superseded rows."""
        return self.replace(self.read())

    def _write(self, rows: DataFrame, output_dir: str) -> int:
        rows = rows.select(self.schema.names)
        if self.sort_by:
            sort_columns = [*self.partition_by, *self.sort_by, self.key]
            rows = rows.repartitionByRange(*sort_columns).sortWithinPartitions(
                *sort_columns
            )
        return write_parquet(
            rows, output_dir, "error", partitionBy=list(self.partition_by)
        )

    def _keys(self, key_dirs: list[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType([self.schema[self.key]]))
        return reader.option("recursiveFileLookup", True).parquet(*key_dirs)

    def _write_index(self, key_dirs: list[str], load_dir: str) -> None:
        self._keys(key_dirs).orderBy(self.key).write.parquet(f"{load_dir}/{_KEYS}")

    def _key_folders(self, version_dir: str, start: int, end: int) -> list[str]:
        """Return the fewest directories that cover the keys of the loads in ``[start, end)``."""
        key_dirs = []
        while end > start:
            load_dir = f"{version_dir}/load={end - 1}"
            has_index = filesystem.exists(self.spark, f"{load_dir}/{_KEYS}")
            key_dirs.append(f"{load_dir}/{_KEYS}" if has_index else load_dir)
            end -= _index_span(end) if has_index else 1
        return key_dirs

    def _superseded(self, version_dir: str) -> DataFrame | None:
        tombstone_dirs = filesystem.matching(
            self.spark, f"{version_dir}/load=*/{_SUPERSEDED}"
        )
        reader = self.spark.read.option("recursiveFileLookup", True)
        return reader.parquet(*tombstone_dirs) if tombstone_dirs else None

    def _paths(self, version_dir: str) -> list[str]:
        version_paths = (
            [version_dir] if filesystem.exists(self.spark, version_dir) else []
        )
        return version_paths + self._original(version_dir)

    def _original(self, version_dir: str) -> list[str]:
        return (
            [self.starts_from]
            if self.starts_from and version_dir == self._version_folder(0)
            else []
        )

    def _current_folder(self) -> str:
        marker = filesystem.COMPLETION_MARKER
        committed_versions = filesystem.list_partition_numbers(
            self.spark, self.path, "version", marker
        )
        return self._version_folder(max(committed_versions, default=0))

    def _version_folder(self, version: int) -> str:
        return f"{self.path}/version={version}"


def _index_span(load_count: int) -> int:
    """Return the number of loads covered by the index written with load ``load_count - 1``."""
    span = 1
    while load_count % (span * LOADS_PER_INDEX) == 0:
        span *= LOADS_PER_INDEX
    return span
