"""Spark session configuration, memory cleanup and concurrent job submission."""

import gc
import logging
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

Result = TypeVar("Result")

_MAX_CONCURRENT_STEPS = 20

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use RocksDB because per-customer streaming state is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression slows down planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "riskloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``.

    The settings only affect performance and cleanup: results are the same in any session.
    """
    conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def release_memory(spark: SparkSession) -> bool:
    """Run garbage collection and trim the JVM's native heap. Call between steps of a long job.

    Spark drops shuffle files and broadcasts only once their handles have been garbage-collected.
    The C allocator also retains hundreds of MB that the JVM has freed after compiling plans, which
    count against a container's memory limit. Returns whether this JVM supports native heap trimming.
    """
    gc.collect()
    spark._jvm.System.gc()
    try:
        _run_diagnostic_command(spark, "systemTrimNativeHeap")
    except Py4JError as error:
        logger.info("this JVM cannot trim its native heap: %s", error)
        return False
    return True


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps in a thread pool and return their results in order.

    The threads only submit Spark jobs, so that one job's short stages don't leave the cluster
    idle. They inherit the caller's job group and tags, and can be cancelled with it.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def _run_diagnostic_command(spark: SparkSession, command: str) -> None:
    jvm = spark._jvm
    arguments = spark.sparkContext._gateway.new_array(jvm.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = command
    # Py4J cannot access the MBean server's implementation class, so call its public interface.
    methods = jvm.Class.forName("javax.management.MBeanServer").getMethods()
    invoke = next(method for method in methods if method.getName() == "invoke")
    invoke.invoke(
        jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(), arguments
    )
