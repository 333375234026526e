"""Process-level analytics: memory, garbage collection, throughput and lifetime."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmetrics.functions.numbers import counter_increase, is_finite
from fleetmetrics.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    seconds_between,
)
from fleetmetrics.operators.joins import join_lookup_table
from fleetmetrics.operators.labels import known_executors, with_reporter_settings
from fleetmetrics.operators.quantiles import median_column, rank_values
from fleetmetrics.operators.registry import REPORT_KEY, finite_samples
from fleetmetrics.operators.timelines import (
    Timeline,
    with_running_values,
    total,
    with_previous,
)
from fleetmetrics.storage.scratch import materialize

# Exported names of the Spark and runtime metrics used in the analyses.
HEAP_USED = "jvm_heap_used"
HEAP_MAX = "jvm_heap_max"
HEAP_USAGE = "jvm_heap_usage"
ACTIVE_TASKS = "executor_threadpool_activetasks"
COMPLETE_TASKS = "executor_threadpool_completetasks"
YOUNG_GC_MS = "jvm_g1_young_generation_time"
GC_SECONDS = "jvm_gc_collection_seconds_sum"
GC_COUNT = "jvm_gc_collection_seconds_count"


def max_sample_value(sample_name: str) -> Column:
    """Return an aggregate expression for the maximum value of samples named ``sample_name``."""
    return F.max(F.when(F.col("sample_name") == sample_name, F.col("sample_value")))


def reporter_lifetimes(readings: DataFrame) -> DataFrame:
    """Return the ``first_ts`` and ``last_ts`` of each reporter's readings."""
    return readings.groupBy("reporter_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def heap_pressure(readings: DataFrame, usage_threshold: float = 0.9) -> DataFrame:
    """Summarize heap utilization per process, using reports that have both used and max heap."""
    usage_ratio = F.col("used") / F.col("heap_limit")
    return (
        finite_samples(readings, HEAP_USED, HEAP_MAX)
        .groupBy(*REPORT_KEY)
        .agg(
            max_sample_value(HEAP_USED).alias("used"),
            max_sample_value(HEAP_MAX).alias("heap_limit"),
        )
        .filter("used IS NOT NULL AND heap_limit > 0")
        .groupBy("reporter_id")
        .agg(
            F.count("*").alias("reports"),
            F.max("used").alias("peak_used"),
            F.avg(usage_ratio).alias("mean_ratio"),
            F.max(usage_ratio).alias("peak_ratio"),
            F.count_if(usage_ratio >= usage_threshold).alias("high_reports"),
            F.min(F.when(usage_ratio >= usage_threshold, F.col("ts"))).alias(
                "first_high_ts"
            ),
        )
    )


def gc_overhead(jvm_samples: DataFrame) -> DataFrame:
    """Compute the fraction of wall-clock time spent in GC, per process and garbage collector."""

    def sum_increases(column: str) -> Column:
        return F.sum(
            counter_increase(F.col(f"previous.{column}"), F.col(column))
        ).alias(column)

    collector_key = ("reporter_id", "label_text")
    gc_counters = (
        jvm_samples.filter(F.col("sample_name").isin(GC_SECONDS, GC_COUNT))
        .filter(is_finite("sample_value"))
        .groupBy(*collector_key, "ts", "seq")
        .agg(
            max_sample_value(GC_SECONDS).alias("gc_seconds"),
            max_sample_value(GC_COUNT).alias("collections"),
        )
        .dropna()
    )
    return (
        with_previous(
            gc_counters, Timeline(collector_key), "ts", "gc_seconds", "collections"
        )
        .filter("previous IS NOT NULL")
        .groupBy(*collector_key)
        .agg(
            sum_increases("gc_seconds"),
            sum_increases("collections"),
            seconds_between(F.min("previous.ts"), F.max("ts")).alias("elapsed_seconds"),
        )
        .withColumns(
            {
                "overhead": F.try_divide("gc_seconds", "elapsed_seconds"),
                "mean_pause_seconds": F.try_divide("gc_seconds", "collections"),
            }
        )
    )


def executor_stragglers(
    readings: DataFrame,
    reporters: DataFrame,
    min_executors: int = 3,
    straggler_ratio: float = 0.5,
) -> DataFrame:
    """Compare each executor's task rate with its application's median and flag stragglers."""
    sample = F.struct("ts", "seq", "raw_name", "sample_value")
    completed_tasks = F.col("last.sample_value") - F.col("first.sample_value")
    task_rates = (
        finite_samples(readings, COMPLETE_TASKS)
        .groupBy("reporter_id")
        .agg(F.min(sample).alias("first"), F.max(sample).alias("last"))
        .filter("first.ts < last.ts")
        .withColumn(
            "tasks_per_second", completed_tasks / seconds_between("first.ts", "last.ts")
        )
        .join(known_executors(readings).filter("executor != 'driver'"), "reporter_id")
    )
    executors = materialize(
        with_reporter_settings(task_rates, reporters, "app_id", how="inner").select(
            "app_id", "reporter_id", "executor", "tasks_per_second"
        )
    )
    app_medians = (
        rank_values(executors, ["app_id"], "tasks_per_second")
        .filter(F.col("total_weight") >= min_executors)
        .groupBy("app_id")
        .agg(median_column("tasks_per_second").alias("app_median"))
    )
    return join_lookup_table(
        executors, materialize(app_medians), ["app_id"], "inner"
    ).withColumn(
        "straggler", F.col("tasks_per_second") < F.col("app_median") * straggler_ratio
    )


def process_concurrency(readings: DataFrame, reporters: DataFrame) -> DataFrame:
    """Compute total process time and peak process concurrency per cluster.

    A process is active from its first reading to its last, inclusive.
    """
    processes = with_reporter_settings(
        reporter_lifetimes(readings), reporters, "cluster_id"
    ).withColumn("micros", micros_between("first_ts", "last_ts").cast("double"))
    lifecycle_events = materialize(
        processes.selectExpr(
            "cluster_id",
            "stack(2, first_ts, 1, 0, micros, last_ts, 0, 1, 0D) AS (ts, started, ended, micros)",
        )
        .groupBy("cluster_id", "ts")
        .agg(
            *(F.sum(column).alias(column) for column in ("started", "ended", "micros"))
        )
    )
    running_aggs = {"remaining": total(F.expr("started - ended"))}
    return (
        with_running_values(
            lifecycle_events, Timeline(["cluster_id"], ["ts"]), running_aggs
        )
        .withColumn("live", F.expr("remaining + ended"))
        .groupBy("cluster_id")
        .agg(
            F.sum("started").alias("processes"),
            (F.sum("micros") / MICROS_PER_SECOND).alias("process_seconds"),
            F.max("live").alias("peak_processes"),
            F.expr("min_by(ts, struct(-live, ts)) AS peak_ts"),
        )
    )
