"""Queries that compute the output of metrics sinks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmetrics.functions.names import ALL_PREFIXES, metric_name
from fleetmetrics.operators import (
    exposition,
    instruments,
    labels,
    registry,
    reports,
    snapshots,
)
from fleetmetrics.plans.scans import scan_registry
from fleetmetrics.sources.tables import read_table, read_tables
from fleetmetrics.storage.scratch import materialize, stored


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct raw metric name to its exported name."""
    names = read_table(spark, data_dir, "readings").select("raw_name").distinct()
    return registry.normalize_names(names)


def normalize_other_prefixes(
    spark: SparkSession, data_dir: str, prefixes: Sequence[str] = ALL_PREFIXES
) -> DataFrame:
    """Derive series names and executors with more application ID prefixes; flag changed names."""
    readings = read_table(spark, data_dir, "readings")
    names = registry.normalize_names(
        readings.select(*registry.SERIES_KEY).distinct(), prefixes
    )
    flagged_names = names.withColumn(
        "changed", F.col("metric_name") != metric_name("raw_name")
    )
    executors = materialize(labels.known_executors(readings, prefixes))
    return labels.with_reporter_settings(flagged_names, executors, "executor")


def collect_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all readings to samples."""
    return registry.collect_registry(read_table(spark, data_dir, "readings"))


def export_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return samples for numeric and boolean gauges."""
    return registry.collect_registry(
        read_table(spark, data_dir, "readings"), kinds=["gauge"]
    )


def export_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return samples for counters."""
    return registry.collect_registry(
        read_table(spark, data_dir, "readings"), kinds=["counter"]
    )


def export_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return samples for meters."""
    return registry.collect_registry(
        read_table(spark, data_dir, "readings"), kinds=["meter"]
    )


def export_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quantile and count samples for histograms."""
    return registry.collect_registry(
        read_table(spark, data_dir, "readings"), kinds=["histogram"]
    )


def export_timers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quantile (in seconds) and count samples for timers."""
    return registry.collect_registry(
        read_table(spark, data_dir, "readings"), kinds=["timer"]
    )


def executor_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each process's executor label."""
    return labels.executor_labels(read_table(spark, data_dir, "readings"))


def push_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reporter's grouping labels and push URL."""
    reporters = read_table(spark, data_dir, "reporters")
    return labels.push_addresses(reporters, executor_labels(spark, data_dir)).drop(
        "gateway"
    )


def labelled_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled samples for every report in the typed readings."""
    readings = read_table(spark, data_dir, "readings")
    return reports.labelled_report(readings, read_table(spark, data_dir, "reporters"))


def labelled_full_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the runtime and registry samples of every dumped report under one label set."""
    jvm_samples, reporters = read_tables(spark, data_dir, "jvm_samples", "reporters")
    readings = materialize(scan_registry(spark, data_dir))
    samples = reports.full_report(
        reports.runtime_samples(jvm_samples), registry.reported_readings(readings)
    )
    return labels.attach_labels(samples, reporters, labels.known_executors(readings))


def render_exposition(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Render each report as exposition text, write it to a new directory and read it back."""
    readings = registry.partition_by_report(read_table(spark, data_dir, "readings"))
    bodies = exposition.registry_bodies(
        registry.reported_readings(readings), partitioned=True
    )
    return stored(bodies, output_dir, "bodies")


def push_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a push request (URL and body) for every report."""
    readings = read_table(spark, data_dir, "readings")
    return reports.report_requests(readings, read_table(spark, data_dir, "reporters"))


def periodic_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every series at ten-second intervals, forward-filling gaps of up to a minute."""
    return snapshots.periodic_snapshots(read_table(spark, data_dir, "readings"))


def summarize_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw increments and measurements into readings."""
    return instruments.summarize_observations(
        read_table(spark, data_dir, "observations")
    )
