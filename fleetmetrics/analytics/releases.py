"""Redeployment analysis that compares each run of a Spark driver with the previous run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetmetrics.functions.numbers import is_finite
from fleetmetrics.functions.times import HOUR, period_number
from fleetmetrics.operators.joins import join_lookup_table
from fleetmetrics.operators.quantiles import value_timeline
from fleetmetrics.operators.registry import SERIES_KEY, collect_registry
from fleetmetrics.operators.timelines import (
    Timeline,
    with_running_values,
    total,
    with_previous,
)
from fleetmetrics.session import task_count
from fleetmetrics.storage.scratch import materialize

_DEPLOYMENT_KEY = ("driver", "cluster_id")
_RUN_KEY = (*_DEPLOYMENT_KEY, "run_label")
_METRIC_KEY = ("sample_name", "quantile")
_COMPARISON_KEY = (*_RUN_KEY, "previous_label", *_METRIC_KEY)

# Runs with more values than this for any one metric are ranked in parallel by value range.
VALUES_PER_TASK = 400_000


def _hourly_values(readings: DataFrame, reporters: DataFrame) -> DataFrame:
    """Collect hourly ``values`` per gauge or quantile series, with the run and first timestamp."""
    runs = reporters.filter("driver IS NOT NULL").selectExpr(
        "reporter_id",
        "driver",
        "coalesce(cluster_id, 'undefined') AS cluster_id",
        "coalesce(job_id, app_id) AS run_label",
    )
    samples = collect_registry(
        readings, kinds=["gauge", "counter", "histogram", "timer"]
    )
    gauges_and_quantiles = samples.filter(
        "metric_type = 'gauge' OR quantile IS NOT NULL"
    )
    value_arrays = (
        gauges_and_quantiles.filter(is_finite("sample_value"))
        .groupBy(*SERIES_KEY, *_METRIC_KEY, period_number("ts", HOUR))
        .agg(F.collect_list("sample_value").alias("values"), F.min("ts").alias("ts"))
        .select("reporter_id", *_METRIC_KEY, "values", "ts")
    )
    return join_lookup_table(value_arrays, runs, ["reporter_id"], "inner").drop(
        "reporter_id"
    )


def _build_histograms(value_arrays: DataFrame) -> DataFrame:
    """Count each ``value`` in a comparison's current (``own``) and previous (``other``) runs."""
    return (
        value_arrays.withColumn("value", F.explode("values"))
        .groupBy(*_COMPARISON_KEY, "value")
        .agg(F.sum("own").alias("own"), F.sum("other").alias("other"))
    )


def _rank_small_comparisons(value_arrays: DataFrame, tasks: int) -> DataFrame:
    """Compute cumulative and total counts for small comparisons, shuffling only value arrays."""
    window = Window.partitionBy(*_COMPARISON_KEY).orderBy("value")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return _build_histograms(value_arrays.repartition(tasks, *_COMPARISON_KEY)).select(
        *_COMPARISON_KEY,
        "value",
        *(F.sum(side).over(cumulative_window).alias(side) for side in ("own", "other")),
        *(
            F.sum(side).over(full_window).alias(f"n_{side}")
            for side in ("own", "other")
        ),
    )


def _ranked_in_bands(value_arrays: DataFrame) -> DataFrame:
    """Compute cumulative and total counts for comparisons of any size, split by value range."""
    running_aggs = {"own": total(F.col("own")), "other": total(F.col("other"))}
    totals = {"n_own": "own", "n_other": "other"}
    return with_running_values(
        _build_histograms(value_arrays),
        value_timeline(_COMPARISON_KEY, "value"),
        running_aggs,
        final=totals,
    )


def _median(rank: str, count: str) -> str:
    """Build a SQL aggregate for the median of ranked values, or null if there are none.

    The two middle values are halved before they are added to avoid overflow.
    """
    lower = f"min(value) FILTER (WHERE 2 * {rank} >= {count})"
    upper = f"min(value) FILTER (WHERE 2 * {rank} > {count})"
    return f"{lower} / 2 + {upper} / 2"


def _aggregate_comparisons(ranked: DataFrame) -> DataFrame:
    return (
        ranked.filter("n_own > 0")
        .groupBy(*_COMPARISON_KEY)
        .agg(
            F.max("n_own").alias("samples"),
            F.expr(_median("own", "n_own")).alias("median_value"),
            F.max("n_other").alias("previous_samples"),
            F.expr(_median("other", "n_other")).alias("previous_median"),
            F.expr("max(abs(own / n_own - try_divide(other, n_other))) AS shift"),
        )
    )


def run_comparison(readings: DataFrame, reporters: DataFrame) -> DataFrame:
    """Compare each run's gauge and quantile medians with those of the previous run.

    A run consists of reporters that share a driver, cluster and job id (or application id if the
    job id is null). ``shift`` is the Kolmogorov-Smirnov distance between the two runs' values.
    Duplicates count once.
    """
    values = materialize(_hourly_values(readings, reporters))
    run_stats = materialize(
        values.groupBy(*_RUN_KEY, *_METRIC_KEY)
        .agg(F.min("ts").alias("ts"), F.sum(F.size("values")).alias("size"))
        .groupBy(*_RUN_KEY)
        .agg(
            F.min("ts").alias("ts"),
            F.sum("size").alias("size"),
            (F.max("size") > VALUES_PER_TASK).alias("large"),
        )
    )
    n_values, has_large_runs = run_stats.selectExpr(
        "coalesce(sum(size), 0)", "any(large)"
    ).first()
    timeline = Timeline(_DEPLOYMENT_KEY, ["ts", "run_label"])
    run_pairs = materialize(
        with_previous(run_stats, timeline, "run_label", "large").selectExpr(
            *_RUN_KEY,
            "previous.run_label AS previous_label",
            "large OR previous.large AS large",
        )
    )

    current = join_lookup_table(values, run_pairs, _RUN_KEY).selectExpr(
        "*", "1L AS own", "0L AS other"
    )
    rekeyed = values.withColumnRenamed("run_label", "previous_label")
    previous = join_lookup_table(
        rekeyed, run_pairs, [*_DEPLOYMENT_KEY, "previous_label"], "inner"
    )
    combined = current.unionByName(previous.selectExpr("*", "0L AS own", "1L AS other"))
    is_large = F.col("large").eqNullSafe(True)
    tasks = task_count(readings.sparkSession, n_values, VALUES_PER_TASK)
    small_results = _aggregate_comparisons(
        _rank_small_comparisons(combined.filter(~is_large), tasks)
    )
    return (
        small_results.union(
            _aggregate_comparisons(_ranked_in_bands(combined.filter(is_large)))
        )
        if has_large_runs
        else small_results
    )
