"""Queries that analyze streaming query throughput and health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetmetrics.analytics import offsets, query_health, root_cause, throughput
from fleetmetrics.sources.event_logs import parse_run_events
from fleetmetrics.sources.tables import read_table, read_tables


def query_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each query's totals across restarts, deduplicating replayed batches."""
    return throughput.query_totals(read_table(spark, data_dir, "progress"))


def fleet_throughput_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up hourly batches, rows and busy time by cluster and driver label, with subtotals."""
    tables = read_tables(spark, data_dir, "progress", "reporters")
    return throughput.fleet_throughput_rollup(*tables)


def batch_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact batch latency quantiles per query."""
    return throughput.batch_duration_quantiles(read_table(spark, data_dir, "progress"))


def phase_time_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each query's batch duration by execution phase."""
    return throughput.phase_time_breakdown(read_table(spark, data_dir, "progress"))


def slowest_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten slowest batches per cluster and hour."""
    return throughput.slowest_batches(
        *read_tables(spark, data_dir, "progress", "reporters")
    )


def backlog_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of three or more consecutive batches where a query fell behind its input."""
    return query_health.backlog_episodes(read_table(spark, data_dir, "progress"))


def stalled_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find queries that kept triggering without input for at least a minute."""
    return query_health.stalled_queries(read_table(spark, data_dir, "progress"))


def query_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every restart with its downtime, replayed batches and change in cost."""
    return query_health.query_restarts(read_table(spark, data_dir, "progress"))


def watermark_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each run's watermark lags processing time and how long it stalled."""
    return query_health.watermark_lag(read_table(spark, data_dir, "progress"))


def state_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stateful operator's state growth and whether its state ever shrank."""
    return query_health.state_growth(read_table(spark, data_dir, "progress"))


def query_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each run in the event logs as open, stopped or failed."""
    run_events = parse_run_events(read_table(spark, data_dir, "event_log_lines"))
    return query_health.query_run_outcomes(run_events)


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skipped or reprocessed offsets per topic partition."""
    return offsets.offset_gaps(read_table(spark, data_dir, "progress"))


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each query's input skew across a topic's partitions."""
    return offsets.partition_skew(read_table(spark, data_dir, "progress"))


def batch_driver_heap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each micro-batch to its Spark driver's heap usage in the preceding minute."""
    tables = read_tables(spark, data_dir, "progress", "readings", "reporters")
    return root_cause.batch_driver_heap(*tables)


def slowdown_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each application's gauges with its batch latency."""
    tables = read_tables(spark, data_dir, "progress", "readings", "reporters")
    return root_cause.slowdown_correlations(*tables)


def downstream_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the direct and transitive downstream queries affected when a query stalls."""
    return root_cause.downstream_queries(read_table(spark, data_dir, "progress"))
