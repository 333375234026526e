"""Compute per-minute anomaly scores for each process relative to the fleet baseline."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmetrics.analytics.processes import (
    ACTIVE_TASKS,
    COMPLETE_TASKS,
    HEAP_USAGE,
    YOUNG_GC_MS,
    max_sample_value,
)
from fleetmetrics.functions.names import ALL_PREFIXES
from fleetmetrics.functions.numbers import is_finite
from fleetmetrics.functions.times import MINUTE, period_start, seconds_between
from fleetmetrics.operators.labels import with_reporter_settings
from fleetmetrics.operators.registry import finite_samples
from fleetmetrics.storage.scratch import materialize

SIGNALS = ("heap_usage", "gc_rate", "active_tasks", "task_rate", "timer_p99")

_ANY_TIMER_MS = "any timer"
_MIN_VARIANCE = 0.05


class BaselineModel(NamedTuple):
    """Each signal's mean and inverse standard deviation, plus a decorrelating whitening matrix."""

    means: list[float]
    scales: list[float]
    whitening: list[list[float]]


def _rate_per_second(sample_name: str) -> Column:
    """Return an aggregate expression for the per-second increase of a cumulative sample."""
    matches_name = F.col("sample_name") == sample_name
    ts = F.when(matches_name, F.col("ts"))
    value = F.when(matches_name, F.col("sample_value"))
    return F.try_divide(
        F.max(value) - F.min(value), seconds_between(F.min(ts), F.max(ts))
    )


def _aggregate_signals_by_minute(readings: DataFrame) -> DataFrame:
    """Aggregate `SIGNALS` by process and minute, log-transforming the long-tailed ones."""
    names = (HEAP_USAGE, YOUNG_GC_MS, ACTIVE_TASKS, COMPLETE_TASKS)
    timers = readings.filter((F.col("kind") == "timer") & is_finite("p99")).selectExpr(
        "reporter_id",
        "ts",
        f"'{_ANY_TIMER_MS}' AS sample_name",
        "p99 / 1e6 AS sample_value",
    )
    gauges = finite_samples(readings, *names, prefixes=ALL_PREFIXES).select(
        *timers.columns
    )
    return (
        gauges.union(timers)
        .filter("sample_value >= 0")
        .groupBy("reporter_id", period_start("ts", MINUTE).alias("minute_start"))
        .agg(
            max_sample_value(HEAP_USAGE).alias("heap_usage"),
            F.log1p(_rate_per_second(YOUNG_GC_MS)).alias("gc_rate"),
            F.log1p(max_sample_value(ACTIVE_TASKS)).alias("active_tasks"),
            F.log1p(_rate_per_second(COMPLETE_TASKS)).alias("task_rate"),
            F.log1p(max_sample_value(_ANY_TIMER_MS)).alias("timer_p99"),
            F.bool_or(F.col("sample_name").isin(ACTIVE_TASKS, COMPLETE_TASKS)).alias(
                "runs_tasks"
            ),
        )
    )


def _fit_baseline(features: DataFrame) -> BaselineModel:
    """Fit the baseline model from a single aggregated row of means and covariances."""
    covar_exprs = [f"covar_pop({x}, {y})" for x in SIGNALS for y in SIGNALS]
    moments = features.selectExpr(
        *(f"avg({signal})" for signal in SIGNALS), *covar_exprs
    ).first()
    means, *covariance = np.nan_to_num(np.array(moments, dtype=float)).reshape(
        -1, len(SIGNALS)
    )
    stddevs = np.sqrt(np.diag(covariance))
    has_variance = ~np.isclose(stddevs, 0)
    scales = np.divide(1, stddevs, out=np.zeros_like(stddevs), where=has_variance)
    # Pairwise covariances cover different sets of minutes, so the matrix may not be positive
    # definite. Flooring the eigenvalues keeps it invertible.
    eigenvalues, eigenvectors = np.linalg.eigh(covariance * np.outer(scales, scales))
    whitening = (
        eigenvectors.T / np.sqrt(np.maximum(eigenvalues, _MIN_VARIANCE))[:, np.newaxis]
    )
    return BaselineModel(means.tolist(), scales.tolist(), whitening.tolist())


def _score_minutes(features: DataFrame) -> DataFrame:
    """Fit a `BaselineModel` on all per-minute rows and score each row against it."""
    baseline = _fit_baseline(features)
    standardized = {
        signal: F.coalesce((F.col(signal) - mean) * scale, F.lit(0.0))
        for signal, mean, scale in zip(
            SIGNALS, baseline.means, baseline.scales, strict=True
        )
    }
    whitened = [
        sum(
            weight * F.col(signal)
            for weight, signal in zip(weights, SIGNALS, strict=True)
        )
        for weights in baseline.whitening
    ]
    distances = [
        F.struct(F.abs(signal).alias("distance"), F.lit(signal).alias("signal"))
        for signal in SIGNALS
    ]
    return features.withColumns(standardized).withColumns(
        {
            "score": F.sqrt(sum(component**2 for component in whitened)),
            "leading_signal": F.greatest(*distances)["signal"],
        }
    )


def process_anomaly_scores(readings: DataFrame, reporters: DataFrame) -> DataFrame:
    """Score each process and minute by the Mahalanobis distance of its `SIGNALS` from the baseline.

    Separate fleet-wide baselines are fitted for processes that run tasks and those that do not. A
    minute scores high if one signal is extreme or if normally correlated signals diverge.
    ``leading_signal`` has the largest absolute z-score. Missing signals are imputed with the mean.
    """
    features = materialize(_aggregate_signals_by_minute(readings))
    scores = _score_minutes(features.filter("runs_tasks")).union(
        _score_minutes(features.filter("NOT runs_tasks"))
    )
    return with_reporter_settings(scores, reporters, "app_id", "cluster_id").select(
        "reporter_id", "app_id", "cluster_id", "minute_start", "score", "leading_signal"
    )
