"""Queries that compute estimates from sketches or trained models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetmetrics.analytics import sketches
from fleetmetrics.models import (
    baselines,
    capacity,
    process_anomalies,
    process_risk,
    workloads,
)
from fleetmetrics.sources.tables import read_table, read_tables
from fleetmetrics.storage.scratch import stored


def approx_observation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the six quantiles of every histogram and timer in bounded memory."""
    return sketches.approx_observation_quantiles(
        read_table(spark, data_dir, "observations")
    )


def approx_latency_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write hourly sketches to a new directory and roll up cluster and fleet timer quantiles."""
    hourly = sketches.latency_sketches(
        *read_tables(spark, data_dir, "observations", "reporters")
    )
    return sketches.latency_rollup(stored(hourly, output_dir, "latency-sketches"))


def approx_active_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write hourly sketches to a new directory and estimate active series counts at each grain."""
    hourly = sketches.series_sketches(
        *read_tables(spark, data_dir, "readings", "reporters")
    )
    return sketches.active_series(stored(hourly, output_dir, "series-sketches"))


def approx_busiest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent metric names (heavy hitters) in the raw observations."""
    return sketches.busiest_metrics(read_table(spark, data_dir, "observations"))


def decayed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-decayed quantiles that favour recent measurements, like a live histogram."""
    return sketches.decayed_quantiles(read_table(spark, data_dir, "observations"))


def duration_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each query's baseline batch duration for setting alert thresholds."""
    return baselines.duration_baselines(read_table(spark, data_dir, "progress"))


def batch_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each query's overhead, per-row cost and sustainable input rate."""
    return capacity.batch_cost_model(read_table(spark, data_dir, "progress"))


def input_rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-step-ahead input rate forecasts and actuals for the last 20% of each run."""
    return capacity.input_rate_forecast(read_table(spark, data_dir, "progress"))


def workload_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster queries into up to four groups by batch size, latency and idleness."""
    return workloads.workload_groups(read_table(spark, data_dir, "progress"))


def oom_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted out-of-memory risk and actual outcome for the latest processes."""
    return process_risk.oom_risk(*read_tables(spark, data_dir, "readings", "reporters"))


def process_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly score and most anomalous signal per process and minute."""
    tables = read_tables(spark, data_dir, "readings", "reporters")
    return process_anomalies.process_anomaly_scores(*tables)
