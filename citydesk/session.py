"""Spark session setup tuned for these jobs.

The library works with any session; the CLI uses this one.
"""

from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Per-ticket streaming state grows without bound, so it is kept on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every expression dominates the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_DIAGNOSTIC_COMMANDS = "com.sun.management:type=DiagnosticCommand"
_TRIM_COMMAND = "systemTrimNativeHeap"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("citydesk")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def release_freed_memory(spark: SparkSession) -> bool:
    """Release the driver JVM's freed native memory to the operating system.

    The C allocator otherwise retains it, which adds up to hundreds of megabytes of off-heap memory
    over many jobs. Equivalent to ``jcmd <pid> System.trim_native_heap``; memory in use is
    unaffected. Does nothing and returns False if the JVM does not support the command.
    """
    jvm = spark._jvm
    server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    # Py4J cannot access the methods of the server's class, only those of its public interface.
    methods = jvm.java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    arguments = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(_DIAGNOSTIC_COMMANDS)
    arguments[1] = _TRIM_COMMAND
    try:
        invoke_method.invoke(server, arguments)
    except Py4JJavaError:
        return False
    return True
