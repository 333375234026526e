"""Health checks for streaming queries. Duplicates count once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmetrics.functions.numbers import is_finite
from fleetmetrics.functions.times import MINUTE, seconds_between
from fleetmetrics.operators.joins import join_lookup_table
from fleetmetrics.operators.progress import RUN_KEY, deduplicate_events
from fleetmetrics.operators.timelines import (
    Timeline,
    aggregate_consecutive_runs,
    with_previous,
)
from fleetmetrics.storage.scratch import materialize

_EPISODE_COLUMNS = (
    *RUN_KEY,
    "first.seq AS start_seq",
    "first.ts AS start_ts",
    "last.ts AS end_ts",
)


def backlog_episodes(progress: DataFrame, min_batches: int = 3) -> DataFrame:
    """Find consecutive batches in which a run's input rate exceeded its processing rate."""
    input_rate = F.col("input_rows_per_second")
    processing_rate = F.col("processed_rows_per_second")
    events = deduplicate_events(
        progress,
        "query_id",
        "run_id",
        F.col("num_input_rows").alias("input_rows"),
        (input_rate - processing_rate).alias("peak_deficit"),
        (
            is_finite(input_rate)
            & is_finite(processing_rate)
            & (input_rate > processing_rate)
        ).alias("behind"),
    )
    return (
        aggregate_consecutive_runs(
            events,
            Timeline(RUN_KEY),
            "behind",
            sums=["input_rows"],
            peaks=["peak_deficit"],
        )
        .filter(f"behind AND length >= {min_batches}")
        .selectExpr(
            *_EPISODE_COLUMNS, "length AS batches", "input_rows", "peak_deficit"
        )
    )


def stalled_queries(progress: DataFrame, min_seconds: int = MINUTE) -> DataFrame:
    """Find consecutive empty triggers in a run, with the times input was last seen and resumed."""
    events = deduplicate_events(
        progress, "query_id", "run_id", F.expr("num_input_rows <= 0 AS empty")
    )
    return (
        aggregate_consecutive_runs(events, Timeline(RUN_KEY), "empty")
        .filter(
            F.col("empty") & (seconds_between("first.ts", "last.ts") >= min_seconds)
        )
        .selectExpr(
            *_EPISODE_COLUMNS,
            "length AS empty_triggers",
            "before.ts AS last_input_ts",
            "after.ts AS resumed_ts",
        )
    )


def watermark_lag(progress: DataFrame) -> DataFrame:
    """Compute each run's watermark lag and the longest period the watermark did not advance.

    Spark reports the Unix epoch until a watermark is set; those events are skipped.
    """
    events = deduplicate_events(
        progress, "query_id", "run_id", "event_time.watermark_ts"
    )
    intervals = aggregate_consecutive_runs(
        events.filter("unix_micros(watermark_ts) > 0"),
        Timeline(RUN_KEY),
        "watermark_ts",
    )
    # Lag grows while the watermark is unchanged, so it peaks at each interval's last event.
    lag_seconds = seconds_between("watermark_ts", "last.ts")
    return intervals.groupBy(*RUN_KEY).agg(
        F.sum("length").alias("event_count"),
        F.max_by("watermark_ts", "last").alias("last_watermark"),
        F.max_by(lag_seconds, "last").alias("last_lag_seconds"),
        F.max(lag_seconds).alias("max_lag_seconds"),
        F.max(seconds_between("first.ts", "last.ts")).alias("longest_hold_seconds"),
    )


def state_growth(progress: DataFrame, min_events: int = 10) -> DataFrame:
    """Summarize state size per run and stateful operator, flagging monotonically growing state."""
    operator_key = (*RUN_KEY, "operator_no")
    state_sizes = (
        deduplicate_events(
            progress, "query_id", "run_id", "state_operators.num_rows_total"
        )
        .select("*", F.posexplode("num_rows_total").alias("position", "size"))
        .filter("size IS NOT NULL")
        .selectExpr(*RUN_KEY, "position + 1 AS operator_no", "ts", "seq", "size")
    )
    sort_key = F.struct("ts", "seq")
    first_rows = F.min_by("size", sort_key)
    last_rows = F.max_by("size", sort_key)
    elapsed_minutes = seconds_between(F.min("ts"), F.max("ts")) / MINUTE
    never_evicts_expr = (
        f"event_count >= {min_events} AND shrinks = 0 AND last_rows > first_rows"
    )
    return (
        with_previous(state_sizes, Timeline(operator_key), "size")
        .groupBy(*operator_key)
        .agg(
            F.count("*").alias("event_count"),
            first_rows.alias("first_rows"),
            last_rows.alias("last_rows"),
            F.max("size").alias("peak_rows"),
            F.expr("count_if(size < previous.size) AS shrinks"),
            F.try_divide(last_rows - first_rows, elapsed_minutes).alias(
                "rows_per_minute"
            ),
        )
        .withColumn("never_evicts", F.expr(never_evicts_expr))
    )


def query_restarts(progress: DataFrame) -> DataFrame:
    """Return the downtime, replayed batch count and change in per-row cost for each restart."""
    events = deduplicate_events(
        progress, "query_id", "run_id", "batch_id", "num_input_rows", "trigger_ms"
    )
    sort_key = F.struct("ts", "seq", "reporter_id")
    filter_clause = "FILTER (WHERE num_input_rows > 0 AND trigger_ms IS NOT NULL)"
    runs = events.groupBy("query_id", "run_id").agg(
        F.min("ts").alias("restart_ts"),
        F.min(sort_key).alias("first"),
        F.max(sort_key).alias("last"),
        F.expr(
            f"sum(trigger_ms) {filter_clause} / sum(num_input_rows) {filter_clause} AS cost"
        ),
    )
    timeline = Timeline(["query_id"], ["restart_ts", "run_id"])
    restarts = materialize(
        with_previous(runs, timeline, "run_id", "last", "cost")
        .filter("previous IS NOT NULL")
        .select(
            "query_id",
            "run_id",
            F.col("previous.run_id").alias("previous_run_id"),
            "restart_ts",
            seconds_between("previous.last.ts", "restart_ts").alias("downtime_seconds"),
            F.expr("first.reporter_id != previous.last.reporter_id AS new_listener"),
            F.try_divide("cost", "previous.cost").alias("cost_ratio"),
        )
    )
    join_keys = ["query_id", "run_id"]
    batches = (
        progress.filter("num_input_rows > 0").select(*join_keys, "batch_id").distinct()
    )
    previous_batches = batches.withColumnRenamed("run_id", "previous_run_id")
    replay_counts = (
        join_lookup_table(batches, restarts, join_keys, "inner")
        .join(previous_batches, previous_batches.columns, "semi")
        .groupBy(join_keys)
        .agg(F.count("*").alias("replayed_batches"))
    )
    return (
        restarts.join(replay_counts, join_keys, "left")
        .fillna(0, ["replayed_batches"])
        .select(*restarts.drop("cost_ratio").columns, "replayed_batches", "cost_ratio")
    )


def query_run_outcomes(run_events: DataFrame) -> DataFrame:
    """Classify each logged run as open, stopped or failed, with the first line of any error."""
    outcome_expr = "CASE WHEN ending IS NULL THEN 'open' WHEN ending.exception IS NULL THEN 'stopped'"
    return (
        run_events.groupBy("app_id", "query_id", "run_id")
        .agg(
            F.expr(
                "min(struct(line_no, query_name, ts)) FILTER (WHERE started) AS beginning"
            ),
            F.expr(
                "max(struct(line_no, exception)) FILTER (WHERE NOT started) AS ending"
            ),
        )
        .selectExpr(
            "app_id",
            "query_id",
            "run_id",
            "beginning.query_name",
            "beginning.ts AS started_ts",
            f"{outcome_expr} ELSE 'failed' END AS outcome",
            r"substring_index(ending.exception, '\n', 1) AS error_line",
        )
    )
