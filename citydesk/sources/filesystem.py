"""File and directory operations on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession

# Marker file added to a directory once all of its contents have been written.
COMPLETION_MARKER = "_COMPLETE"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = file_system.globStatus(hadoop_path) or ()
    return sorted(status.getPath().toString() for status in statuses)


def list_partition_numbers(
    spark: SparkSession, parent: str, name: str, marker: str = ""
) -> list[int]:
    """List the sorted numbers of ``parent/<name>=<number>`` partitions that contain ``marker``."""
    paths = matching(spark, f"{parent}/{name}=*/{marker}")
    return sorted(int(path.rpartition("=")[2].partition("/")[0]) for path in paths)


def make_directory(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"Could not create {path}")


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory to ``target``, which must not already exist."""
    file_system, target_path = _resolve_hadoop_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")


def delete_staging_dir(spark: SparkSession, staging: str) -> None:
    """Recursively delete a staging directory. Use only on one the caller has just created."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, staging)
    file_system.delete(hadoop_path, True)


def write_note(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, such as a marker or a report."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
