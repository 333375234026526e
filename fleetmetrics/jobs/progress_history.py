"""Consolidates progress events from all origins into a single history table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmetrics.operators.grouping import first_per_key, descending_order
from fleetmetrics.operators.joins import join_lookup_table
from fleetmetrics.operators.labels import with_reporter_settings
from fleetmetrics.sources.event_logs import parse_progress_events, get_malformed_lines
from fleetmetrics.sources.progress_json import EVENT_COLUMNS, parse_progress_lines
from fleetmetrics.sources.tables import fingerprint, read_table
from fleetmetrics.sources.text_logs import (
    ENTRY_KEY,
    parse_progress_entries,
    progress_entry_lines,
)
from fleetmetrics.storage.kept_table import (
    TransactionalTable,
    PartitionSpec,
    partition_by_date,
)
from fleetmetrics.storage.loads import write_concurrently
from fleetmetrics.storage.scratch import materialize, scratch_folder

_EVENT_KEY = ("query_id", "run_id", "ts")
_PROVENANCE = ("origin", "position", "reporter_id", "app_id")


def _parse_progress_lines(lines: DataFrame, reporters: DataFrame) -> DataFrame:
    parsed = parse_progress_lines(lines).selectExpr(
        "*", "seq AS position", "line_text AS text"
    )
    return with_reporter_settings(parsed, reporters, "app_id")


def _parse_text_logs(lines: DataFrame, reporters: DataFrame) -> DataFrame:
    """Parse driver logs, emitting one malformed record for every line of an invalid entry."""
    entry_lines = progress_entry_lines(lines)
    entries = materialize(parse_progress_entries(entry_lines))
    invalid_entries = entries.filter("NOT valid").selectExpr(
        "reporter_id", "line_no AS first_line", "reason"
    )
    malformed = join_lookup_table(
        entry_lines, invalid_entries, ENTRY_KEY, "inner"
    ).withColumnRenamed("part", "text")
    records = entries.filter("valid").unionByName(malformed, allowMissingColumns=True)
    return with_reporter_settings(
        records.withColumnRenamed("line_no", "position"), reporters, "app_id"
    )


def _parse_event_logs(lines: DataFrame, _reporters: DataFrame) -> DataFrame:
    return (
        parse_progress_events(lines)
        .unionByName(get_malformed_lines(lines), allowMissingColumns=True)
        .selectExpr(
            "*",
            "line_no AS position",
            "line_text AS text",
            "bigint(NULL) AS reporter_id",
        )
    )


class Origin(NamedTuple):
    """A source table and the parser that turns it into events and malformed records."""

    table: str
    parse: Callable[[DataFrame, DataFrame], DataFrame]


# In descending priority: if an event appears in several origins, the first listed takes precedence.
ORIGINS = {
    "lines": Origin("progress_lines", _parse_progress_lines),
    "driver_log": Origin("driver_log_lines", _parse_text_logs),
    "event_log": Origin("event_log_lines", _parse_event_logs),
}


def _read_origin_records(spark: SparkSession, input_dir: str, origin: str) -> DataFrame:
    """Read an origin's events, plus its malformed records with their ``reason`` and ``text``."""
    table, parse = ORIGINS[origin]
    parsed = parse(
        read_table(spark, input_dir, table), read_table(spark, input_dir, "reporters")
    )
    records = parsed.withColumn("origin", F.lit(origin))
    return materialize(records.select(*_PROVENANCE, *EVENT_COLUMNS, "reason", "text"))


def _deduplicate_by_priority(events: DataFrame) -> DataFrame:
    """Keep the event from the highest-priority origin for each key.

    If a record was loaded twice, the later copy is kept, along with its ``app_id``.
    """
    priority = F.array_position(F.lit(list(ORIGINS)), F.col("origin"))
    return first_per_key(
        events, _EVENT_KEY, [priority, *descending_order(*_PROVENANCE, "load_no")]
    )


def progress_history_merge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    origins: Sequence[str] = tuple(ORIGINS),
) -> DataFrame:
    """Upsert each origin's events into the ``history`` table as a separate load.

    Malformed records go to ``quarantine``. Load order does not affect the result, and a restart
    skips loads that are already merged. Returns the history.
    """
    output_dir = output_dir or scratch_folder(spark, "progress-history")
    history = TransactionalTable(
        spark, f"{output_dir}/history", partition_by_date("ts")
    )
    quarantine = TransactionalTable(
        spark, f"{output_dir}/quarantine", PartitionSpec("source", F.col("origin"))
    )

    load_names = {
        origin: f"{origin}-{fingerprint(spark, input_dir, ORIGINS[origin].table, 'reporters')}"
        for origin in origins
    }
    merged_loads = set(history.loads) & set(quarantine.loads)
    pending_origins = [
        origin for origin in origins if load_names[origin] not in merged_loads
    ]
    parse_tasks = [
        partial(_read_origin_records, spark, input_dir, origin)
        for origin in pending_origins
    ]
    for origin, records in zip(
        pending_origins, write_concurrently(spark, *parse_tasks), strict=True
    ):
        load_no = F.lit(len(history.loads)).alias("load_no")
        events = records.filter("reason IS NULL").select(
            *_PROVENANCE, *EVENT_COLUMNS, load_no
        )
        malformed = records.filter("reason IS NOT NULL").select(
            *_PROVENANCE, "reason", "text"
        )
        load_name = load_names[origin]
        write_concurrently(
            spark,
            partial(
                history.merge,
                events,
                _deduplicate_by_priority,
                history.partitions_of(events),
                load_name,
            ),
            partial(
                quarantine.merge,
                malformed,
                lambda df: df.distinct(),
                [origin],
                load_name,
            ),
        )
    return history.read().select("app_id", "origin", *EVENT_COLUMNS)
