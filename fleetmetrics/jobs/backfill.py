"""Backfill metrics from event logs for applications that ran without a listener or sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetmetrics.operators.progress import progress_samples, running_progress_metrics
from fleetmetrics.sources.event_logs import (
    parse_executor_metrics,
    parse_progress_events,
    get_malformed_lines,
)
from fleetmetrics.sources.tables import fingerprint, read_table
from fleetmetrics.storage.kept_table import TransactionalTable, partition_by_date
from fleetmetrics.storage.loads import write_concurrently
from fleetmetrics.storage.scratch import materialize, scratch_folder

_COLUMNS = (
    "app_id",
    "line_no",
    "ts",
    "executor",
    "raw_name",
    "sample_name",
    "metric_type",
    "sample_value",
)


def backfilled_samples(lines: DataFrame) -> DataFrame:
    """Return the nine running metrics after each logged progress event, plus executor gauges."""
    events = materialize(parse_progress_events(lines)).withColumnRenamed(
        "line_no", "seq"
    )
    listener_samples = progress_samples(
        running_progress_metrics(events, by=["app_id"])
    ).selectExpr(
        "*", "seq AS line_no", "sample_name AS raw_name", "string(NULL) AS executor"
    )
    executor_samples = parse_executor_metrics(lines).selectExpr(
        "*", "'gauge' AS metric_type"
    )
    return listener_samples.select(*_COLUMNS).union(executor_samples.select(*_COLUMNS))


def event_log_backfill_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the ``samples`` table from event logs and return its contents.

    Existing rows in ``samples`` and ``quarantine`` are replaced for the applications in the input.
    Rows for other applications are unchanged.
    """
    output_dir = output_dir or scratch_folder(spark, "backfill")
    lines = read_table(spark, input_dir, "event_log_lines")
    load_id = fingerprint(spark, input_dir, "event_log_lines")
    app_ids = lines.select("app_id")
    samples = TransactionalTable(
        spark, f"{output_dir}/samples", partition_by_date("ts")
    )
    quarantine = TransactionalTable(spark, f"{output_dir}/quarantine")
    write_concurrently(
        spark,
        lambda: samples.replace_keys(app_ids, backfilled_samples(lines), load_id),
        lambda: quarantine.replace_keys(app_ids, get_malformed_lines(lines), load_id),
    )
    return samples.read()
