"""Predict out-of-memory (OOM) failures from each process's first minute of heap usage."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmetrics.analytics.processes import HEAP_USAGE, reporter_lifetimes
from fleetmetrics.functions.names import ALL_PREFIXES
from fleetmetrics.functions.times import MINUTE, seconds_between
from fleetmetrics.operators.labels import with_reporter_settings
from fleetmetrics.operators.registry import REPORT_KEY, finite_samples
from fleetmetrics.operators.timelines import (
    Timeline,
    with_running_values,
    total,
    with_previous,
)
from fleetmetrics.storage.scratch import materialize

# Spark's exit code for a process that ran out of memory.
OOM_EXIT_CODE = 52

# Heap usage rises until a garbage collection and then drops, so its increases indicate the
# allocation rate, and its minimum indicates how much memory is never reclaimed.
_HEAP_FEATURES = {
    "mean_usage": "avg(usage)",
    "least_usage": "min(usage)",
    "peak_usage": "max(usage)",
    "last_usage": "max_by(usage, struct(ts, seq))",
    "mean_rise": "avg(least(usage - previous.usage, 0.1)) FILTER (WHERE usage > previous.usage)",
    "mean_step": "avg(greatest(least(usage - previous.usage, 0.1), -0.1))"
    " FILTER (WHERE previous IS NOT NULL)",
}


def _get_terminated_processes(
    readings: DataFrame, reporters: DataFrame, holdout_divisor: int
) -> DataFrame:
    """Return terminated processes that ran over a minute, marking the latest as ``held_out``."""
    processes = materialize(
        with_reporter_settings(reporter_lifetimes(readings), reporters, "exit_code")
        .filter(
            F.isnotnull("exit_code") & (seconds_between("first_ts", "last_ts") > MINUTE)
        )
        .selectExpr(
            "reporter_id",
            "first_ts",
            f"exit_code = {OOM_EXIT_CODE} AS out_of_memory",
            "0 AS fleet",
        )
    )
    # The whole fleet shares one key, but the single-task step sees only one count per second.
    timeline = Timeline(
        ["fleet"], ["first_ts", "reporter_id"], F.unix_seconds("first_ts")
    )
    return with_running_values(
        processes, timeline, {"place": total(F.lit(1))}, final={"size": "place"}
    ).select(
        "reporter_id",
        "first_ts",
        "out_of_memory",
        F.expr(f"place > size - size DIV {holdout_divisor} AS held_out"),
    )


def _first_minute_features(readings: DataFrame, processes: DataFrame) -> DataFrame:
    samples = finite_samples(readings, HEAP_USAGE, prefixes=ALL_PREFIXES)
    heap_usage = (
        with_reporter_settings(samples, processes, "first_ts", how="inner")
        .filter("sample_value BETWEEN 0 AND 1")
        .filter(seconds_between("first_ts", "ts") <= MINUTE)
        .groupBy(*REPORT_KEY)
        .agg(F.max("sample_value").alias("usage"))
    )
    return (
        with_previous(heap_usage, Timeline(["reporter_id"]), "usage")
        .groupBy("reporter_id")
        .agg(*(F.expr(sql).alias(name) for name, sql in _HEAP_FEATURES.items()))
    )


def oom_risk(
    readings: DataFrame, reporters: DataFrame, holdout_divisor: int = 4
) -> DataFrame:
    """Predict the OOM probability of each holdout process from its first minute of heap usage.

    The latest ``1 / holdout_divisor`` of the processes are held out, and a logistic regression is
    fitted on the earlier ones. Missing features are imputed with the training mean.
    """
    processes = materialize(
        _get_terminated_processes(readings, reporters, holdout_divisor)
    )
    examples = materialize(
        processes.join(
            _first_minute_features(readings, processes), "reporter_id", "left"
        )
    ).withColumn("label", F.col("out_of_memory").cast("double"))
    training_means = (
        examples.filter("NOT held_out")
        .agg(*(F.avg(column).alias(column) for column in ("label", *_HEAP_FEATURES)))
        .fillna(0.0)
        .first()
    )
    examples = examples.fillna(training_means.asDict()).withColumn(
        "features", array_to_vector(F.array(*_HEAP_FEATURES))
    )
    holdout = examples.filter("held_out")
    risk = F.lit(training_means["label"])
    if 0 < training_means["label"] < 1:
        model = LogisticRegression(regParam=0.02, tol=1e-4).fit(
            examples.filter("NOT held_out")
        )
        holdout = model.transform(holdout)
        risk = vector_to_array(F.col("probability"))[1]
    return holdout.select(
        "reporter_id", "first_ts", "out_of_memory", risk.alias("risk")
    )
