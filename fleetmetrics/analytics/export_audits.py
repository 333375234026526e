"""Audits of metric sinks for data loss, collisions and late delivery. Duplicates count once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetmetrics.analytics.processes import reporter_lifetimes
from fleetmetrics.functions.times import (
    MICROS_PER_SECOND,
    REPORT_PERIOD,
    micros_between,
    seconds_between,
)
from fleetmetrics.operators.intervals import count_overlaps
from fleetmetrics.operators.joins import join_lookup_table
from fleetmetrics.operators.labels import (
    attach_labels,
    known_executors,
    push_addresses,
    with_reporter_settings,
)
from fleetmetrics.operators.quantiles import quantile_columns, rank_values
from fleetmetrics.operators.registry import (
    IS_SUMMARY,
    REPORT_KEY,
    SERIES_KEY,
    export_samples,
    reported_readings,
    to_samples,
    with_family,
    with_rejection_reason,
)
from fleetmetrics.operators.timelines import (
    Timeline,
    lowest,
    with_running_values,
    with_previous,
)
from fleetmetrics.storage.scratch import materialize


def rejected_readings(readings: DataFrame) -> DataFrame:
    """Summarize readings that produce no sample, by reporter and rejection reason."""
    return (
        with_rejection_reason(readings)
        .filter("reason IS NOT NULL")
        .select(*REPORT_KEY, "raw_name", "reason")
        .distinct()
        .groupBy("reporter_id", "reason")
        .agg(
            F.count("*").alias("rejected"),
            F.count_distinct("raw_name").alias("raw_names"),
            F.count_distinct("ts", "seq").alias("reports"),
            F.min("raw_name").alias("example_name"),
        )
    )


def _find_collision_candidates(readings: DataFrame) -> DataFrame:
    """Return series whose sample name may collide with another series from the same reporter."""
    name_expr = (
        f"explode(IF({IS_SUMMARY}, array(family, family || '_count'), array(family)))"
    )
    names = with_family(readings.select(*SERIES_KEY, "kind").distinct()).selectExpr(
        *SERIES_KEY, f"{name_expr} AS sample_name"
    )
    shared_names = (
        names.groupBy("reporter_id", "sample_name")
        .agg((F.min("raw_name") != F.max("raw_name")).alias("is_shared"))
        .filter("is_shared")
    )
    return names.join(shared_names, ["reporter_id", "sample_name"], "semi").select(
        *SERIES_KEY
    )


def name_collisions(readings: DataFrame) -> DataFrame:
    """Find distinct metrics from one process that share a sample name within a report.

    Candidates are identified from the distinct names first, so only their readings are converted.
    """
    candidates = join_lookup_table(
        readings, materialize(_find_collision_candidates(readings)), SERIES_KEY, "semi"
    )
    sample_name_window = Window.partitionBy(*REPORT_KEY, "sample_name")
    return (
        export_samples(candidates)
        .select(*REPORT_KEY, "sample_name", "raw_name", "metric_type")
        .distinct()
        .withColumn("namesakes", F.count("*").over(sample_name_window))
        .filter("namesakes > 1")
        .groupBy("reporter_id", "sample_name")
        .agg(
            F.count_distinct("ts", "seq").alias("reports"),
            F.min("ts").alias("first_ts"),
            F.count_distinct("raw_name").alias("raw_names"),
            F.min("raw_name").alias("least_name"),
            F.max("raw_name").alias("greatest_name"),
            (F.min("metric_type") != F.max("metric_type")).alias("mixed_types"),
        )
    )


def series_cardinality(readings: DataFrame, reporters: DataFrame) -> DataFrame:
    """Count distinct series and raw metric names per cluster and metric family."""
    per_reporter = (
        to_samples(reported_readings(readings, by_series=True))
        .groupBy(*SERIES_KEY, "family", "sample_name", "quantile")
        .agg(F.count("*").alias("samples"))
    )
    series_id = F.struct(
        "driver", "instance", "job_id", "executor", "sample_name", "quantile"
    )
    families = materialize(
        attach_labels(per_reporter, reporters, known_executors(readings))
        .groupBy("cluster_id", "family")
        .agg(
            F.count_distinct(series_id).alias("series_count"),
            F.count_distinct("reporter_id").alias("reporter_count"),
            F.count_distinct("raw_name").alias("raw_names"),
            F.sum("samples").alias("samples"),
        )
    )
    clusters = families.groupBy("cluster_id").agg(
        F.sum("series_count").alias("cluster_series")
    )
    return join_lookup_table(
        families, materialize(clusters), ["cluster_id"]
    ).selectExpr(*families.columns, "series_count / cluster_series AS cluster_share")


def grouping_key_collisions(readings: DataFrame, reporters: DataFrame) -> DataFrame:
    """Find processes that pushed to the same URL concurrently, overwriting each other's metrics."""
    addresses = push_addresses(reporters, known_executors(readings)).filter(
        "url IS NOT NULL"
    )
    lifetimes = materialize(
        addresses.select("reporter_id", "url").join(
            reporter_lifetimes(readings), "reporter_id"
        )
    )
    overlaps = count_overlaps(lifetimes, ["url"], "reporter_id", "first_ts", "last_ts")
    return lifetimes.join(
        overlaps.toDF("reporter_id", "rivals", "least_rival_id"), "reporter_id"
    )


def report_gaps(readings: DataFrame, period_seconds: int = REPORT_PERIOD) -> DataFrame:
    """Find gaps longer than 1.5 reporting periods between a sink's consecutive reports."""
    report_times = readings.select("reporter_id", "ts").distinct()
    return (
        with_previous(report_times, Timeline(["reporter_id"], ["ts"]), "ts")
        .withColumn("gap_seconds", seconds_between("previous.ts", "ts"))
        .filter(F.col("gap_seconds") > 1.5 * period_seconds)
        .selectExpr(
            "reporter_id",
            "previous.ts AS gap_start",
            "ts AS gap_end",
            "gap_seconds",
            f"floor(gap_seconds / {period_seconds} + 0.5) - 1 AS missed_reports",
        )
    )


def arrival_lag(readings: DataFrame, reporters: DataFrame) -> DataFrame:
    """Compute arrival lag statistics and the number of out-of-order reports per cluster."""
    reports = readings.groupBy(*REPORT_KEY).agg(F.min("received_at").alias("arrival"))
    running_aggs = {"first_of_newer": lowest(F.col("arrival"))}
    arrivals = with_running_values(
        reports, Timeline(["reporter_id"], backwards=True), running_aggs
    )
    lags = materialize(
        with_reporter_settings(arrivals, reporters, "cluster_id").select(
            "cluster_id",
            micros_between("ts", "arrival").alias("lag"),
            F.expr("first_of_newer < arrival AS overtaken"),
        )
    )
    lag_seconds_expr = f"lag / {MICROS_PER_SECOND}"
    return (
        rank_values(
            lags, ["cluster_id"], "lag", F.count_if("overtaken").alias("overtaken")
        )
        .groupBy("cluster_id")
        .agg(
            F.sum("weight").alias("reports"),
            *quantile_columns(
                lag_seconds_expr, {"p50_seconds": "0.5", "p99_seconds": "0.99"}
            ),
            F.expr(f"max({lag_seconds_expr}) AS max_seconds"),
            F.expr("sum(IF(lag < 0, weight, 0)) AS early_reports"),
            F.sum("overtaken").alias("overtaken_reports"),
        )
    )
