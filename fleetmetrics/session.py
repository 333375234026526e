"""SparkSession builders and configuration helpers."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # One process can produce a large share of the rows, so handling skew is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing a Python call site for every column expression dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Incremental jobs rerun the same plans on every load; the default cache evicts their code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def cluster_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session whose master and resources come from ``spark-submit``.

    These settings do not affect results, so the library also works with any other session.
    """
    conf = {**_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("fleetmetrics").config(map=conf).getOrCreate()


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session sized for small inputs."""
    return cluster_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": str(cores),
            # Telemetry compresses so well that even a file of a few megabytes is worth splitting.
            "spark.sql.files.openCostInBytes": "512k",
            "spark.ui.showConsoleProgress": "false",
            **(settings or {}),
        }
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def fixed_partition_count(spark: SparkSession) -> int:
    """Return the partition count to use where AQE cannot coalesce small partitions."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        min(partitions, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else partitions
    )


def task_count(spark: SparkSession, size: int, size_per_task: int) -> int:
    """Return a partition count that bounds the work per task and gives every core a task."""
    min_tasks = min(fixed_partition_count(spark), spark.sparkContext.defaultParallelism)
    return max(min_tasks, math.ceil(size / size_per_task))


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
