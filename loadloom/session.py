"""SparkSession setup for the jobs. The library also works with any other session."""

import sys
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Clean up checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A full job overflows the default codegen cache of 100 classes, which forces recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Return deep-tree histograms as direct task results to avoid a separate fetch.
    "spark.task.maxDirectResultSize": "32m",
    # Capturing a Python call site per column expression dominates planning time for wide feature tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Tune the JVM for batch throughput rather than short GC pauses.
_LOCAL_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:InitialRAMPercentage=10"
)


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession.

    Without ``local_cores``, the master, memory and shuffle partition count come from ``spark-submit``. With it,
    Spark runs in local mode and is tuned for data that fits on one machine.
    """
    options = dict(_SETTINGS)
    if local_cores:
        options |= {
            "spark.master": f"local[{local_cores}]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": _LOCAL_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": str(local_cores),
            "spark.sql.files.openCostInBytes": str(512 * 2**10),
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                local_cores
            ),
            # Saves about 40 ms per Python task, which adds up over the many short jobs of a sharded fit.
            "spark.python.unix.domain.socket.enabled": str(
                sys.platform == "linux"
            ).lower(),
        }
    return (
        SparkSession.builder.appName("loadloom")
        .config(map=options | dict(settings or {}))
        .getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, func: Callable, items: Iterable, max_workers: int = 4
) -> list:
    """Call ``func`` on each item in a thread pool so that the resulting Spark jobs run concurrently."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
