"""Root cause and downstream impact analysis for slow queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmetrics.analytics.processes import HEAP_USED
from fleetmetrics.functions.times import MINUTE, period_number
from fleetmetrics.operators.graphs import shortest_paths
from fleetmetrics.operators.joins import join_lookup_table
from fleetmetrics.operators.labels import known_executors, with_reporter_settings
from fleetmetrics.operators.progress import deduplicate_events, progress_events
from fleetmetrics.operators.registry import (
    SERIES_KEY,
    finite_samples,
    finite_values,
    with_plain_name,
)
from fleetmetrics.operators.timelines import join_as_of
from fleetmetrics.storage.scratch import materialize

# Patterns that extract the directory from Spark's file sink and file source descriptions.
_FILE_SINK_PATTERN = r"(?s)^FileSink\[(.+)\]\z"
_FILE_SOURCE_PATTERN = r"(?s)^FileStreamSource\[(.+)\]\z"


def batch_driver_heap(
    progress: DataFrame,
    readings: DataFrame,
    reporters: DataFrame,
    max_age_seconds: int = MINUTE,
) -> DataFrame:
    """As-of join each micro-batch to the latest heap reading of its application's Spark driver."""
    driver_sinks = known_executors(readings).filter("executor = 'driver'")
    driver_apps = materialize(
        with_reporter_settings(driver_sinks, reporters, "app_id", how="inner")
    )
    heap_samples = with_reporter_settings(
        finite_samples(readings, HEAP_USED), driver_apps, "app_id", how="inner"
    )
    heap_snapshots = heap_samples.select(
        "app_id", F.struct("ts", "seq", "sample_value").alias("heap")
    ).distinct()
    events = with_reporter_settings(
        deduplicate_events(progress, "query_id", "trigger_ms"), reporters, "app_id"
    )
    return join_as_of(
        events, heap_snapshots, ["app_id"], "heap", max_age_seconds
    ).selectExpr(
        "reporter_id",
        "ts",
        "seq",
        "query_id",
        "trigger_ms",
        "heap.ts AS heap_ts",
        "heap.sample_value AS heap_used",
    )


def slowdown_correlations(
    progress: DataFrame, readings: DataFrame, reporters: DataFrame, min_minutes: int = 5
) -> DataFrame:
    """Correlate each application's gauges with its batch latency, using per-minute maximums."""

    def aggregate_by_app(df: DataFrame, value_col: str, *keys: str) -> DataFrame:
        enriched = with_reporter_settings(df, reporters, "app_id", how="inner")
        return enriched.groupBy("app_id", "minute", *keys).agg(
            F.max(value_col).alias(value_col)
        )

    def min_max_scale(column: str) -> Column:
        """Scale to [0, 1] to avoid precision loss on large gauges. Constant series yield null."""
        # Already aggregated to one row per application, gauge and minute, so the window partition
        # size does not depend on the number of processes.
        window = Window.partitionBy("app_id", "sample_name")
        min_value = F.min(column).over(window)
        max_value = F.max(column).over(window)
        return F.try_divide(F.col(column) - min_value, max_value - min_value)

    minute = period_number("ts", MINUTE).alias("minute")
    latencies = (
        progress_events(progress)
        .filter("trigger_ms IS NOT NULL")
        .groupBy("reporter_id", minute)
        .agg(F.max("trigger_ms").alias("latency"))
    )
    gauge_values = with_plain_name(
        finite_values(readings, ["gauge", "counter"])
        .groupBy(*SERIES_KEY, "kind", minute)
        .agg(F.max("sample_value").alias("level"))
    )
    return (
        aggregate_by_app(gauge_values, "level", "sample_name")
        .join(aggregate_by_app(latencies, "latency"), ["app_id", "minute"])
        .withColumns(
            {"level": min_max_scale("level"), "latency": min_max_scale("latency")}
        )
        .dropna()
        .groupBy("app_id", "sample_name")
        .agg(
            F.count("*").alias("paired_minutes"),
            F.round(F.corr("level", "latency"), 9).alias("correlation"),
        )
        .filter(F.col("paired_minutes") >= min_minutes)
    )


def _extract_query_folders(progress: DataFrame) -> DataFrame:
    """Return each query's distinct source and sink directories, with ``writes`` true for sinks."""
    sinks = progress.select(
        "query_id",
        F.regexp_extract("sink_description", _FILE_SINK_PATTERN, 1),
        F.lit(True),
    )
    sources = progress.withColumn(
        "description", F.explode("sources.description")
    ).select(
        "query_id",
        F.regexp_extract("description", _FILE_SOURCE_PATTERN, 1),
        F.lit(False),
    )
    query_dirs = sinks.union(sources).toDF("query_id", "folder", "writes")
    return query_dirs.filter("folder != ''").distinct()


def downstream_queries(progress: DataFrame) -> DataFrame:
    """Find each query's downstream queries via its output directories, with the minimum ``hops``.

    Each lineage graph node (``outlet``) is either a directory with multiple writers or all the
    directories written exclusively by one query. This keeps directories and queries with high
    fan-out from inflating the graph. Query ids are joined back only to build the final result.
    """
    query_dirs = materialize(_extract_query_folders(progress))
    node_expr = "IF(min(query_id) = max(query_id), 'query ' || min(query_id), 'folder ' || folder)"
    nodes = (
        query_dirs.filter("writes")
        .groupBy("folder")
        .agg(F.expr(node_expr).alias("outlet"))
    )
    query_nodes = (
        join_lookup_table(query_dirs, materialize(nodes), ["folder"], "inner")
        .drop("folder")
        .distinct()
    )
    writers = query_nodes.filter("writes").drop("writes")
    readers = query_nodes.filter("NOT writes").drop("writes")
    edges = readers.toDF("query_id", "source").join(
        writers.toDF("query_id", "target"), "query_id"
    )
    self_paths = writers.selectExpr(
        "outlet AS source", "outlet AS target", "0 AS hops"
    ).distinct()
    return (
        shortest_paths(edges)
        .unionByName(self_paths)
        .join(writers.toDF("query_id", "source"), "source")
        .join(readers.toDF("downstream_query_id", "target"), "target")
        .filter("query_id != downstream_query_id")
        .groupBy("query_id", "downstream_query_id")
        .agg((F.min("hops") + 1).alias("hops"))
    )
