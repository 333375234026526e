"""Throughput and latency analytics for streaming queries, computed on deduplicated events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmetrics.functions.times import HOUR, period_start
from fleetmetrics.operators.labels import with_reporter_settings
from fleetmetrics.operators.progress import PHASES, deduplicate_events
from fleetmetrics.operators.quantiles import quantile_columns, rank_values
from fleetmetrics.operators.registry import QUANTILES

_TRIGGER_PHASE = PHASES["trigger_ms"]


def timed_batches(progress: DataFrame) -> DataFrame:
    """Return deduplicated events that have input rows and a trigger duration."""
    events = deduplicate_events(progress, "query_id", "num_input_rows", "trigger_ms")
    return events.filter("num_input_rows > 0 AND trigger_ms IS NOT NULL")


def query_totals(progress: DataFrame) -> DataFrame:
    """Aggregate totals per query across all runs and listeners.

    A restart can reprocess a batch. Only a batch's latest non-empty event counts toward
    ``input_rows``; rows from earlier events count as ``replayed_rows``.
    """
    events = deduplicate_events(
        progress, "query_id", "run_id", "query_name", "batch_id", "num_input_rows"
    )
    sort_key = "struct(ts, seq, reporter_id)"
    activity = (
        events.groupBy("query_id", "run_id", "reporter_id")
        .agg(
            F.expr(
                f"max(struct({sort_key}, query_name)) FILTER (WHERE query_name IS NOT NULL)"
            ),
            F.count("*"),
            F.min("ts"),
            F.max("ts"),
        )
        .toDF(
            "query_id",
            "run_id",
            "reporter_id",
            "named",
            "event_count",
            "first_ts",
            "last_ts",
        )
        .groupBy("query_id")
        .agg(
            F.max("named")["query_name"].alias("query_name"),
            F.count_distinct("run_id").alias("runs"),
            F.count_distinct("reporter_id").alias("listeners"),
            F.sum("event_count").alias("event_count"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )
    batch_totals = (
        events.filter("num_input_rows > 0")
        .groupBy("query_id", "batch_id")
        .agg(
            F.expr(f"max_by(num_input_rows, {sort_key}) AS final_rows"),
            F.sum("num_input_rows").alias("all_rows"),
        )
        .groupBy("query_id")
        .agg(
            F.count("*").alias("batches"),
            F.sum("final_rows").alias("input_rows"),
            F.expr("sum(all_rows - final_rows) AS replayed_rows"),
        )
    )
    totals = activity.join(batch_totals, "query_id", "left")
    return totals.fillna(0, ["batches", "input_rows", "replayed_rows"])


def fleet_throughput_rollup(progress: DataFrame, reporters: DataFrame) -> DataFrame:
    """Roll up hourly batches, rows and busy time by cluster and driver label, with subtotals."""
    additive_measures = ("event_count", "non_empty_batches", "input_rows")
    per_query = (
        deduplicate_events(progress, "query_id", "num_input_rows", "trigger_ms")
        .groupBy(
            "reporter_id", "query_id", period_start("ts", HOUR).alias("hour_start")
        )
        .agg(
            F.count("*").alias("event_count"),
            F.expr("count_if(num_input_rows > 0) AS non_empty_batches"),
            F.sum("num_input_rows").alias("input_rows"),
            F.expr("coalesce(sum(trigger_ms), 0) AS busy_ms"),
        )
    )
    grain = """CASE
        WHEN hour_start IS NULL THEN 'all'
        WHEN cluster_id IS NULL THEN 'hour'
        WHEN driver IS NULL THEN 'cluster'
        ELSE 'driver'
    END AS grain"""
    return (
        with_reporter_settings(per_query, reporters, "cluster_id", "driver")
        .rollup("hour_start", "cluster_id", "driver")
        .agg(
            *(F.sum(measure).alias(measure) for measure in additive_measures),
            F.count_distinct("query_id").alias("queries"),
            F.sum("busy_ms").alias("busy_ms"),
        )
        .selectExpr(grain, "*")
    )


def batch_duration_quantiles(progress: DataFrame) -> DataFrame:
    """Compute exact batch latency quantiles per query, which a last-value gauge cannot provide."""
    quantiles = {f"{column}_ms": quantile for column, quantile in QUANTILES.items()}
    return (
        rank_values(timed_batches(progress), ["query_id"], "trigger_ms")
        .groupBy("query_id")
        .agg(
            F.sum("weight").alias("batches"),
            *quantile_columns("trigger_ms", quantiles),
            F.max("trigger_ms").alias("max_ms"),
        )
    )


def phase_time_breakdown(progress: DataFrame) -> DataFrame:
    """Compute each reported phase's duration and share of total batch time, per query."""
    durations = F.sort_array(F.map_entries("duration_ms")).alias("durations")
    trigger_total_ms = F.when(F.col("phase") == _TRIGGER_PHASE, F.col("total_ms"))
    # The window runs after aggregation, so each partition is small: one row per phase.
    batch_ms = F.max(trigger_total_ms).over(Window.partitionBy("query_id"))
    return (
        deduplicate_events(progress, "query_id", "trigger_ms", durations)
        .filter("trigger_ms IS NOT NULL")
        .select("query_id", F.inline("durations").alias("phase", "ms"))
        .filter("ms IS NOT NULL")
        .groupBy("query_id", "phase")
        .agg(
            F.count("*").alias("event_count"),
            F.sum("ms").alias("total_ms"),
            F.max("ms").alias("max_ms"),
        )
        .withColumn("time_share", F.try_divide("total_ms", batch_ms))
        .filter(F.col("phase") != _TRIGGER_PHASE)
    )


def _slowest_phase() -> Column:
    """Return the phase with the longest duration, breaking ties alphabetically."""
    phases = f"map_filter(duration_ms, (phase, ms) -> phase != '{_TRIGGER_PHASE}' AND ms IS NOT NULL)"
    sort_keys = (
        f"transform(map_entries({phases}), e -> struct(-e.value, e.key AS phase))"
    )
    return F.expr(f"array_min({sort_keys}).phase")


def slowest_batches(
    progress: DataFrame, reporters: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` slowest batches per cluster and hour, each with its slowest phase."""
    event_columns = ("query_id", "batch_id", "num_input_rows", "trigger_ms")
    events = deduplicate_events(
        progress, *event_columns, _slowest_phase().alias("slowest_phase")
    )
    rank_window = Window.partitionBy("cluster_id", "hour_start").orderBy(
        F.desc("trigger_ms"), "ts", "reporter_id", "seq"
    )
    return (
        with_reporter_settings(
            events.filter("trigger_ms IS NOT NULL"), reporters, "cluster_id"
        )
        .withColumn("hour_start", period_start("ts", HOUR))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "cluster_id",
            "hour_start",
            "place",
            "reporter_id",
            "ts",
            *event_columns,
            "slowest_phase",
        )
    )
