"""Shared working directories that are accessible to all executors and survive executor loss."""

import tempfile
import threading
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

_SCRATCH_LOCK = threading.Lock()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    master = spark.conf.get("spark.master")
    return master == "local" or master.startswith("local[")


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only local sessions may leave it unset."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    with _SCRATCH_LOCK:
        return _get_local_scratch_dir().name


@cache
def _get_local_scratch_dir() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="citydesk-", ignore_cleanup_errors=True)


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Return a path under the shared directory that is unique across runs."""
    return f"{get_shared_root(spark)}/citydesk/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared directory as Parquet and read it back to avoid recomputation."""
    spark = df.sparkSession
    path = make_unique_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
