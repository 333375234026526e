"""Computes a query listener's nine metrics (three counters, six gauges) from progress events.

Metrics are shared across all of a listener's queries, and duplicate events are counted each time.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmetrics.operators.grouping import Rollup
from fleetmetrics.operators.joins import join_lookup_table
from fleetmetrics.operators.labels import with_reporter_settings
from fleetmetrics.operators.timelines import (
    Timeline,
    running_max,
    running_last,
    with_running_values,
    total,
)


class Metric(NamedTuple):
    """A listener metric definition, identified by its column name."""

    column: str
    metric_type: str
    help_text: str

    @property
    def sample_name(self) -> str:
        """The exported metric name."""
        return SAMPLE_PREFIX + self.column


# Dashboards and alert rules depend on these exported names, types and help texts.
SAMPLE_PREFIX = "spark_structured_streaming_"
METRICS = (
    Metric("batches_total", "counter", "Total number of batches."),
    Metric("completed_non_empty_jobs", "counter", "Total number of non-zero jobs."),
    Metric("input_rows_total", "counter", "Total number of input events."),
    Metric("num_input_rows_for_job", "gauge", "Input rows fetched per job"),
    Metric("input_rows_per_second", "gauge", "Input rows fetched per second"),
    Metric("processed_rows_per_second", "gauge", "Rows processed per second"),
    Metric("query_duration_ms", "gauge", "Total duration."),
    Metric("query_duration_get_batch_ms", "gauge", "Duration to get batch in ms."),
    Metric("query_duration_get_offset_ms", "gauge", "Duration to get offset in ms."),
)
METRIC_COLUMNS = tuple(metric.column for metric in METRICS)

# Maps each event duration column to its key in Spark's duration map.
PHASES = {
    "trigger_ms": "triggerExecution",
    "get_batch_ms": "getBatch",
    "get_offset_ms": "getOffset",
}

# The per-event increment for each counter, and the source column for each gauge.
COUNTERS = {
    "batches_total": "1L",
    "completed_non_empty_jobs": "IF(num_input_rows > 0, 1L, 0L)",
    "input_rows_total": "num_input_rows",
}
THROUGHPUT_GAUGES = {
    "num_input_rows_for_job": "num_input_rows",
    "input_rows_per_second": "input_rows_per_second",
    "processed_rows_per_second": "processed_rows_per_second",
}
DURATION_GAUGES = {
    "query_duration_ms": "trigger_ms",
    "query_duration_get_batch_ms": "get_batch_ms",
    "query_duration_get_offset_ms": "get_offset_ms",
}
METRIC_INPUTS = ("ts", "seq", *THROUGHPUT_GAUGES.values(), *PHASES)
_EVENT_AGGREGATE_EXPRS = (
    *(f"{increment} AS {counter}" for counter, increment in COUNTERS.items()),
    f"struct(ts, seq, {', '.join(THROUGHPUT_GAUGES.values())}) AS last_event",
    *(
        f"IF({duration} IS NULL, NULL, struct(ts, seq, {duration} AS ms)) AS {gauge}"
        for gauge, duration in DURATION_GAUGES.items()
    ),
)

LISTENER_KEY = ("reporter_id",)
RUN_KEY = ("reporter_id", "query_id", "run_id")


def progress_events(
    progress: DataFrame, *, accept_latest_offset: bool = False
) -> DataFrame:
    """Add the `PHASES` columns to typed progress events to match the parsed progress schema.

    Newer sources report ``latestOffset`` instead of ``getOffset``. Set ``accept_latest_offset`` to
    use it as a fallback.
    """
    durations = {
        column: f"try_element_at(duration_ms, '{key}')"
        for column, key in PHASES.items()
    }
    if accept_latest_offset:
        latest_offset = "try_element_at(duration_ms, 'latestOffset')"
        durations["get_offset_ms"] = (
            f"coalesce({durations['get_offset_ms']}, {latest_offset})"
        )
    return progress.selectExpr(
        "*", *(f"{sql} AS {column}" for column, sql in durations.items())
    )


def deduplicate_events(progress: DataFrame, *columns: Column | str) -> DataFrame:
    """Project typed events to ``reporter_id``, ``ts``, ``seq`` and ``columns``, and deduplicate."""
    return (
        progress_events(progress)
        .select("reporter_id", "ts", "seq", *columns)
        .distinct()
    )


def progress_rollup(by: Sequence[str] = LISTENER_KEY) -> Rollup:
    """Return the rollup that merges partial aggregates.

    Gauge structs start with ``ts`` and ``seq``, so taking the maximum selects the latest value.
    """
    return Rollup(by, sums=tuple(COUNTERS), highs=("last_event", *DURATION_GAUGES))


def to_partial_aggregates(
    events: DataFrame, by: Sequence[str] = LISTENER_KEY
) -> DataFrame:
    """Convert each event to a partial aggregate for `progress_rollup`."""
    return events.selectExpr(*by, *_EVENT_AGGREGATE_EXPRS)


def with_running_aggregates(
    events: DataFrame, previous_state: DataFrame | None = None
) -> DataFrame:
    """Add each listener's running aggregates as ``tally``, resuming from ``previous_state``."""
    rollup = progress_rollup()
    partials = events.withColumn(
        "step", F.expr(f"struct({', '.join(_EVENT_AGGREGATE_EXPRS)})")
    )
    running_aggs = {name: total(F.col(f"step.{name}")) for name in rollup.sums}
    running_aggs |= {name: running_max(F.col(f"step.{name}")) for name in rollup.highs}
    aggregated = with_running_values(partials, Timeline(LISTENER_KEY), running_aggs)
    if previous_state is not None:
        merge_exprs = {
            name: F.col(name) + F.zeroifnull(f"tally.{name}") for name in rollup.sums
        }
        merge_exprs |= {
            name: F.greatest(name, f"tally.{name}") for name in rollup.highs
        }
        aggregated = join_lookup_table(
            aggregated, previous_state, LISTENER_KEY
        ).withColumns(merge_exprs)
    return aggregated.select(*events.columns, F.struct(*running_aggs).alias("tally"))


def _finalize_metrics(
    metrics: DataFrame, reporters: DataFrame | None, by: Sequence[str]
) -> DataFrame:
    """Cast metrics to their output types, using 0 for nulls or when ``query_stats`` is disabled."""
    if reporters is None:
        metrics = metrics.withColumn("query_stats", F.lit(True))
    else:
        metrics = with_reporter_settings(metrics, reporters, "query_stats")

    def build_stat_expr(metric: Metric) -> str:
        sql_type = "bigint" if metric.metric_type == "counter" else "double"
        return f"{sql_type}(IF(query_stats, coalesce({metric.column}, 0), 0)) AS {metric.column}"

    stat_exprs = [
        build_stat_expr(metric)
        for metric in METRICS
        if metric.column != "batches_total"
    ]
    return metrics.selectExpr(*by, "ts", "seq", "batches_total", *stat_exprs)


def metrics_from_aggregates(
    aggregates: DataFrame,
    reporters: DataFrame | None = None,
    by: Sequence[str] = LISTENER_KEY,
) -> DataFrame:
    """Return each aggregate row's nine metrics, with its latest event's ``ts`` and ``seq``."""
    metrics = aggregates.selectExpr(
        *by,
        "last_event.ts",
        "last_event.seq",
        *COUNTERS,
        *(
            f"last_event.{column} AS {gauge}"
            for gauge, column in THROUGHPUT_GAUGES.items()
        ),
        *(f"{gauge}.ms AS {gauge}" for gauge in DURATION_GAUGES),
    )
    return _finalize_metrics(metrics, reporters, by)


def progress_metrics(
    events: DataFrame,
    reporters: DataFrame | None = None,
    by: Sequence[str] = LISTENER_KEY,
) -> DataFrame:
    """Compute the nine metrics per key over all its events in a single aggregation.

    Durations keep their last non-null value. Reporters with ``query_stats`` disabled only count
    batches. Streaming queries keep one row of state per key.
    """
    return metrics_from_aggregates(
        progress_rollup(by)(to_partial_aggregates(events, by)), reporters, by
    )


def running_progress_metrics(
    events: DataFrame,
    reporters: DataFrame | None = None,
    by: Sequence[str] = LISTENER_KEY,
) -> DataFrame:
    """Compute the nine metrics after each event, producing the time series a listener pushes."""
    running_aggs = {
        **{
            counter: total(F.expr(increment)) for counter, increment in COUNTERS.items()
        },
        **{
            gauge: running_last(F.col(duration))
            for gauge, duration in DURATION_GAUGES.items()
        },
    }
    metrics = with_running_values(
        events.select(*by, *METRIC_INPUTS), Timeline(by), running_aggs
    ).withColumns({gauge: F.col(column) for gauge, column in THROUGHPUT_GAUGES.items()})
    return _finalize_metrics(metrics, reporters, by)


def progress_samples(metrics: DataFrame) -> DataFrame:
    """Unpivot the nine metric columns into named sample rows, preserving the other columns."""
    stack_args = ", ".join(
        f"'{metric.sample_name}', '{metric.metric_type}', '{metric.help_text}',"
        f" double({metric.column})"
        for metric in METRICS
    )
    return metrics.selectExpr(
        "*",
        f"stack({len(METRICS)}, {stack_args}) AS (sample_name, metric_type, help_text, sample_value)",
    ).drop(*METRIC_COLUMNS)
