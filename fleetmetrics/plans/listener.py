"""Queries that compute the metrics exported by streaming query listeners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmetrics.operators import instruments, labels, progress
from fleetmetrics.operators.registry import export_samples
from fleetmetrics.sources.tables import read_table, read_tables

# User-defined gauges, as aggregates over a listener's deduplicated events. The last is a string,
# so it is excluded from the export like any gauge that is neither numeric nor boolean.
QUERY_GAUGES = {
    "Batch.maxRows": "max(num_input_rows)",
    "batch.empty-share": "count_if(num_input_rows = 0) / count(*)",
    "batch.Planning Ms": "avg(planning_ms)",
    "query.restarted": "count(DISTINCT query_id, run_id) > count(DISTINCT query_id)",
    "query.countText": "string(count(DISTINCT query_id))",
}


def progress_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final values of each listener's three counters and six gauges."""
    events, reporters = read_tables(spark, data_dir, "progress", "reporters")
    return progress.progress_metrics(progress.progress_events(events), reporters)


def running_progress_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's nine metrics after every event."""
    events, reporters = read_tables(spark, data_dir, "progress", "reporters")
    return progress.running_progress_metrics(
        progress.progress_events(events), reporters
    )


def progress_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streaming application's totals and latest rates and latencies as samples."""
    return progress.progress_samples(progress_metrics(spark, data_dir))


def labelled_progress_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listener samples with the job name and grouping labels used to push them."""
    reporters = read_table(spark, data_dir, "reporters")
    return labels.attach_labels(progress_samples(spark, data_dir), reporters)


def batches_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count batches per listener. Column pruning skips the other eight metrics and their inputs."""
    events = progress.progress_events(read_table(spark, data_dir, "progress"))
    return progress.progress_metrics(events).select("reporter_id", "batches_total")


def input_rows_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total input row count per listener."""
    return progress_metrics(spark, data_dir).select("reporter_id", "input_rows_total")


def non_empty_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-empty batches per listener."""
    return progress_metrics(spark, data_dir).select(
        "reporter_id", "completed_non_empty_jobs"
    )


def latest_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and rates from each listener's latest event."""
    return progress_metrics(spark, data_dir).select(
        "reporter_id", *progress.THROUGHPUT_GAUGES
    )


def latest_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest non-null value of each of the three durations per listener."""
    return progress_metrics(spark, data_dir).select(
        "reporter_id", *progress.DURATION_GAUGES
    )


def custom_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate `QUERY_GAUGES` per listener and apply the gauge export rules."""
    planning_ms = F.col("duration_ms.queryPlanning").alias("planning_ms")
    events = progress.deduplicate_events(
        read_table(spark, data_dir, "progress"),
        "query_id",
        "run_id",
        "num_input_rows",
        planning_ms,
    )
    gauges = {name: F.expr(agg_expr) for name, agg_expr in QUERY_GAUGES.items()}
    samples = export_samples(instruments.custom_gauges(events, gauges))
    return samples.select(
        "reporter_id", "ts", "sample_name", "metric_type", "sample_value"
    )
