"""Queries that analyze processes, their time series and their alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetmetrics.analytics import alerts, backtests, processes, releases, series
from fleetmetrics.sources.tables import read_table, read_tables


def meter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's increase and rate in one-minute windows."""
    return series.meter_rates(read_table(spark, data_dir, "readings"))


def cluster_gauge_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each gauge across a cluster's processes at one-minute intervals."""
    return series.cluster_gauge_totals(
        *read_tables(spark, data_dir, "readings", "reporters")
    )


def gauge_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gauge values that are outliers relative to their series' recent history."""
    return series.gauge_anomalies(read_table(spark, data_dir, "readings"))


def heap_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each process's heap usage relative to its limit."""
    return processes.heap_pressure(read_table(spark, data_dir, "readings"))


def gc_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of wall-clock time spent in GC per process and collector."""
    return processes.gc_overhead(read_table(spark, data_dir, "jvm_samples"))


def executor_stragglers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find executors that complete tasks at less than half their application's typical rate."""
    return processes.executor_stragglers(
        *read_tables(spark, data_dir, "readings", "reporters")
    )


def process_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak process concurrency and total process time per cluster."""
    return processes.process_concurrency(
        *read_tables(spark, data_dir, "readings", "reporters")
    )


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every alert that the rules would have fired over the fleet's history."""
    tables = read_tables(spark, data_dir, "readings", "reporters", "alert_rules")
    return alerts.threshold_alerts(*tables)


def incident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group threshold alerts into incidents to avoid duplicate pages for the same problem."""
    reporters = read_table(spark, data_dir, "reporters")
    return alerts.incident_groups(threshold_alerts(spark, data_dir), reporters)


def alert_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each rule's precision, recall and time to detect against confirmed incidents."""
    tables = read_tables(
        spark, data_dir, "reporters", "alert_rules", "incident_tickets"
    )
    return backtests.backtest_rules(threshold_alerts(spark, data_dir), *tables)


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each application run's gauges and quantiles with those of the previous run."""
    return releases.run_comparison(
        *read_tables(spark, data_dir, "readings", "reporters")
    )
