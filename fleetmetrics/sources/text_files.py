"""Read raw log files into the DataFrames of numbered lines that the parsers expect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmetrics.operators.timelines import Timeline, with_running_values, total

# Event logs are named after their application; rolling logs use "events_<index>_<application>".
_EVENT_LOG_NAME = r"^(?:events_(\d+)_)?([^.]+)"
# Reporter logs are named "<reporter_id>.<anything>".
_REPORTER_LOG_NAME = r"^(\d+)\."


def _read_numbered_lines(
    spark: SparkSession, path: str, owner_id: Column, file_index: Column
) -> DataFrame:
    """Read ``owner``, ``line_no`` and ``line_text``, preserving line order across input splits."""
    lines = spark.read.text(path, recursiveFileLookup=True).select(
        owner_id.alias("owner"),
        F.struct(file_index, "_metadata.file_path", "_metadata.file_block_start").alias(
            "block"
        ),
        F.monotonically_increasing_id().alias("place_in_block"),
        F.col("value").alias("line_text"),
    )
    timeline = Timeline(["owner"], ["block", "place_in_block"], F.col("block"))
    return with_running_values(lines, timeline, {"line_no": total(F.lit(1))}).select(
        "owner", "line_no", "line_text"
    )


def _extract_from_file_name(pattern: str, group: int) -> Column:
    return F.regexp_extract("_metadata.file_name", pattern, group)


def read_event_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of single-file or rolling event logs as ``event_log_lines``."""
    file_index = _extract_from_file_name(_EVENT_LOG_NAME, 1).try_cast("bigint")
    lines = _read_numbered_lines(
        spark, path, _extract_from_file_name(_EVENT_LOG_NAME, 2), file_index
    )
    return lines.withColumnRenamed("owner", "app_id")


def read_text_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of logs as ``driver_log_lines``, ordering each reporter's files by path."""
    error_message = F.concat(
        F.lit("no reporter id starts the name of "), "_metadata.file_path"
    )
    reporter_id = F.coalesce(
        _extract_from_file_name(_REPORTER_LOG_NAME, 1).try_cast("bigint"),
        F.raise_error(error_message),
    )
    lines = _read_numbered_lines(spark, path, reporter_id, F.lit(0))
    return lines.withColumnRenamed("owner", "reporter_id")


def read_progress_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of listener JSON Lines files, named like text logs, as ``progress_lines``."""
    return read_text_logs(spark, path).withColumnRenamed("line_no", "seq")


READERS = {
    "event_log_lines": read_event_logs,
    "driver_log_lines": read_text_logs,
    "progress_lines": read_progress_files,
}
