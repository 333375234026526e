"""Parse streaming query events and executor metrics from Spark application event logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmetrics.functions.evaluation import evaluate_once
from fleetmetrics.functions.json_values import (
    elements_at,
    integer_at,
    members_at,
    number_at,
    string_at,
    with_parsed_json,
)
from fleetmetrics.functions.names import metric_name
from fleetmetrics.functions.times import parse_utc_time
from fleetmetrics.operators.joins import join_lookup_table
from fleetmetrics.sources.progress_json import (
    EVENT_COLUMNS,
    RATES,
    common_event_columns,
    rate_at,
)
from fleetmetrics.storage.scratch import materialize

# Event types parsed by this module, as they appear in the JSON "Event" field.
QUERY_STARTED = (
    "org.apache.spark.sql.streaming.StreamingQueryListener$QueryStartedEvent"
)
QUERY_PROGRESS = (
    "org.apache.spark.sql.streaming.StreamingQueryListener$QueryProgressEvent"
)
QUERY_TERMINATED = (
    "org.apache.spark.sql.streaming.StreamingQueryListener$QueryTerminatedEvent"
)
EXECUTOR_METRICS = "SparkListenerStageExecutorMetrics"
STAGE_COMPLETED = "SparkListenerStageCompleted"

_LINE_KEY = ("app_id", "line_no")
_STAGE_KEY = ["app_id", "stage_id", "stage_attempt"]


def _parse_events(lines_df: DataFrame, *event_types: str) -> DataFrame:
    """Parse well-formed lines of the given event types into ``document``, keeping duplicates."""
    # Pre-filter to avoid unnecessary JSON parsing: a line can only match if it contains the
    # event type literally or has a Unicode escape that could encode part of it.
    line_text = F.col("line_text")
    is_candidate = line_text.contains("\\u")
    for event_type in event_types:
        is_candidate |= line_text.contains(event_type)
    return (
        with_parsed_json(lines_df.filter(is_candidate), "line_text")
        .withColumn("event_type", string_at("document", "$.Event"))
        .filter(F.col("event_type").isin(*event_types))
    )


def _progress_sources() -> Column:
    return elements_at("document", "$.progress.sources")


def _total_rows() -> Column:
    """Sum input rows across a progress event's sources, returning null on bigint overflow."""

    def add_rows(acc: Column, source: Column) -> Column:
        return acc + F.coalesce(integer_at(source, "$.numInputRows"), F.lit(0))

    return F.aggregate(
        _progress_sources(), F.lit(0).cast("decimal(38)"), add_rows
    ).try_cast("bigint")


def get_malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return deduplicated malformed lines with a ``reason`` column.

    A line is malformed if it is blank, is not a JSON object, or is a progress event with an
    invalid row count.
    """
    is_progress = string_at("document", "$.Event") == QUERY_PROGRESS
    reason = (
        F.when(F.trim("line_text") == "", "blank")
        .when(F.isnull("document"), "not_a_json_object")
        .when(is_progress & _total_rows().isNull(), "bad_row_count")
    )
    return (
        with_parsed_json(lines_df, "line_text")
        .select(*_LINE_KEY, "line_text", evaluate_once(reason).alias("reason"))
        .filter("reason IS NOT NULL")
        .distinct()
    )


def parse_progress_events(lines_df: DataFrame) -> DataFrame:
    """Return one row per query progress event.

    Event logs only record row counts and rates per source, so these are summed across sources.
    """
    sources = _progress_sources()

    def sum_rates(field: str) -> Column:
        return F.aggregate(
            sources, F.lit(0.0), lambda acc, source: acc + rate_at(source, field)
        )

    column_exprs = {
        **common_event_columns("document", "$.progress"),
        "num_input_rows": _total_rows(),
        **{column: sum_rates(field) for column, field in RATES.items()},
    }
    event_struct = F.struct(
        *(column_exprs[column].alias(column) for column in EVENT_COLUMNS)
    )
    return (
        _parse_events(lines_df, QUERY_PROGRESS)
        .select(*_LINE_KEY, F.inline(F.array(event_struct)))
        .dropna(subset=["query_id", "run_id", "ts", "num_input_rows"])
        .distinct()
    )


def _stage_key_columns(root_path: str) -> dict[str, Column]:
    return {
        "stage_id": integer_at("document", f'{root_path}["Stage ID"]'),
        "stage_attempt": integer_at("document", f'{root_path}["Stage Attempt ID"]'),
    }


def parse_executor_metrics(lines_df: DataFrame) -> DataFrame:
    """Return memory and garbage-collection gauges for each executor and stage.

    Executor metrics events have no timestamp, so ``ts`` is the latest completion time of the
    stage attempt, or null if there is none.
    """
    completion_time_ms = integer_at("document", '$["Stage Info"]["Completion Time"]')
    completions_df = (
        _parse_events(lines_df, STAGE_COMPLETED)
        .withColumns(_stage_key_columns('$["Stage Info"]'))
        .groupBy(_STAGE_KEY)
        .agg(
            F.max(
                F.timestamp_micros(F.try_multiply(completion_time_ms, F.lit(1000)))
            ).alias("ts")
        )
    )
    metrics = members_at("document", '$["Executor Metrics"]')
    metric_entries = F.map_entries(
        F.transform_values(metrics, lambda _, value: number_at(value, "$"))
    )
    metrics_df = (
        _parse_events(lines_df, EXECUTOR_METRICS)
        .withColumns(
            {
                "executor": string_at("document", '$["Executor ID"]'),
                **_stage_key_columns("$"),
            }
        )
        .select(*_STAGE_KEY, "line_no", "executor", metric_entries.alias("values"))
        .distinct()
    )
    base_columns = (*_LINE_KEY, "executor", "stage_id", "stage_attempt", "ts")
    return (
        join_lookup_table(metrics_df, materialize(completions_df), _STAGE_KEY)
        .select(*base_columns, F.inline("values").alias("raw_name", "sample_value"))
        .filter("sample_value IS NOT NULL")
        .select(
            *base_columns,
            "raw_name",
            metric_name("raw_name").alias("sample_name"),
            "sample_value",
        )
    )


def parse_run_events(lines_df: DataFrame) -> DataFrame:
    """Return query start (``started`` is true) and termination events, keeping duplicates."""
    return (
        _parse_events(lines_df, QUERY_STARTED, QUERY_TERMINATED)
        .select(
            *_LINE_KEY,
            string_at("document", "$.id").alias("query_id"),
            string_at("document", "$.runId").alias("run_id"),
            (F.col("event_type") == QUERY_STARTED).alias("started"),
            string_at("document", "$.name").alias("query_name"),
            parse_utc_time(string_at("document", "$.timestamp")).alias("ts"),
            string_at("document", "$.exception").alias("exception"),
        )
        .filter("query_id IS NOT NULL AND run_id IS NOT NULL")
    )
