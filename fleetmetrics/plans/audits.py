"""Queries that audit the health of the monitoring pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetmetrics.analytics import export_audits, gateway_audits
from fleetmetrics.operators.gateway import latest_state
from fleetmetrics.sources.push_log import accepted_samples, push_targets
from fleetmetrics.sources.tables import read_table, read_tables


def rejected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the readings that cannot be exported, by process and reason."""
    return export_audits.rejected_readings(read_table(spark, data_dir, "readings"))


def name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct metrics within a process that map to the same sample name."""
    return export_audits.name_collisions(read_table(spark, data_dir, "readings"))


def series_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count series per metric family and cluster."""
    readings = read_table(spark, data_dir, "readings")
    return export_audits.series_cardinality(
        readings, read_table(spark, data_dir, "reporters")
    )


def grouping_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find processes that overwrite each other's metrics by pushing with the same grouping key."""
    tables = read_tables(spark, data_dir, "readings", "reporters")
    return export_audits.grouping_key_collisions(*tables)


def report_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each sink's ten-second reporting schedule."""
    return export_audits.report_gaps(read_table(spark, data_dir, "readings"))


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late and how far out of order each cluster's reports arrive."""
    return export_audits.arrival_lag(
        *read_tables(spark, data_dir, "readings", "reporters")
    )


def held_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gateway state after all logged pushes in a single pass."""
    return latest_state(accepted_samples(read_table(spark, data_dir, "push_log")))


def family_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find metric families with conflicting types or help text on the same gateway."""
    return gateway_audits.family_conflicts(held_samples(spark, data_dir))


def stale_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups that a gateway still serves after more than five minutes without a push."""
    targets = push_targets(read_table(spark, data_dir, "push_log"))
    return gateway_audits.stale_groups(targets, held_samples(spark, data_dir))


def push_failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of three or more consecutive failed pushes to a gateway."""
    targets = push_targets(read_table(spark, data_dir, "push_log"))
    return gateway_audits.push_failure_episodes(targets)
