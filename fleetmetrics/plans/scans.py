"""Queries that parse raw telemetry text into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetmetrics.sources.event_logs import (
    parse_executor_metrics,
    parse_progress_events,
)
from fleetmetrics.sources.progress_json import parse_progress
from fleetmetrics.sources.push_log import (
    distinct_pushes,
    push_targets,
    parse_pushed_samples,
)
from fleetmetrics.sources.registry_dumps import (
    deduplicate_dumps,
    get_dump_readings,
    parse_dumps,
)
from fleetmetrics.sources.tables import read_table
from fleetmetrics.sources.text_logs import parse_progress_entries, progress_entry_lines


def scan_progress_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JSON progress lines into typed events, flagging invalid lines."""
    lines = read_table(spark, data_dir, "progress_lines")
    return parse_progress(lines).drop("line_text", "reason")


def scan_event_log_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse progress events from application event logs."""
    return parse_progress_events(read_table(spark, data_dir, "event_log_lines"))


def scan_driver_log_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse progress events from Spark driver text logs."""
    entry_lines = progress_entry_lines(read_table(spark, data_dir, "driver_log_lines"))
    return parse_progress_entries(entry_lines).drop("reason")


def scan_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each deduplicated registry dump into one typed reading per metric."""
    dumps = deduplicate_dumps(read_table(spark, data_dir, "registry_dumps"))
    return get_dump_readings(parse_dumps(dumps))


def scan_jvm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse memory and GC gauges per executor and stage from event logs."""
    return parse_executor_metrics(read_table(spark, data_dir, "event_log_lines"))


def scan_push_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the gateway, job and grouping labels from each logged push URL."""
    return push_targets(read_table(spark, data_dir, "push_log")).drop("http_status")


def scan_push_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse samples from the body of each logged push, whether or not it was accepted."""
    pushes = read_table(spark, data_dir, "push_log").select("push_id", "payload")
    return parse_pushed_samples(distinct_pushes(pushes))
