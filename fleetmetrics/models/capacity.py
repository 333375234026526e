"""Estimate each query's maximum throughput and forecast its input rate."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmetrics.analytics.throughput import timed_batches
from fleetmetrics.functions.numbers import is_finite
from fleetmetrics.operators.progress import RUN_KEY, deduplicate_events
from fleetmetrics.operators.timelines import (
    Timeline,
    with_running_values,
    total,
    with_history,
)
from fleetmetrics.storage.scratch import materialize

_LAGS = 8
# Clip log-rate differences to this magnitude so that one burst cannot skew the fit or a forecast.
_MAX_STEP = 0.5


def batch_cost_model(progress: DataFrame, min_batches: int = 10) -> DataFrame:
    """Regress each query's batch duration on input rows (OLS) and derive its maximum throughput."""
    moments = (
        timed_batches(progress)
        .groupBy("query_id")
        .agg(
            F.count("*").alias("batches"),
            F.avg("num_input_rows").alias("mean_rows"),
            F.avg("trigger_ms").alias("mean_ms"),
            F.regr_sxx("trigger_ms", "num_input_rows").alias("rows_scatter"),
            F.regr_syy("trigger_ms", "num_input_rows").alias("ms_scatter"),
            F.regr_sxy("trigger_ms", "num_input_rows").alias("joint_scatter"),
            # Floating-point error can give a constant column a nonzero sum of squared deviations.
            F.expr("min(num_input_rows) < max(num_input_rows) AS rows_vary"),
            F.expr("min(trigger_ms) < max(trigger_ms) AS ms_vary"),
        )
        .filter(f"batches >= {min_batches} AND rows_vary")
    )
    # For integer inputs, joint_scatter is a multiple of 1 / batches. Round to the nearest multiple
    # to keep a zero slope exact, since a slope of 1e-17 would imply an unrealistic throughput.
    slope = (
        "IF(ms_vary, rint(joint_scatter * batches) / batches / rows_scatter + 0D, 0D)"
    )
    return moments.withColumn("ms_per_row", F.expr(slope)).selectExpr(
        "query_id",
        "batches",
        "mean_ms - ms_per_row * mean_rows AS overhead_ms",
        "ms_per_row",
        "IF(ms_vary, ms_per_row * ms_per_row * rows_scatter / ms_scatter, NULL) AS r_squared",
        "IF(ms_per_row > 0, 1000 / ms_per_row, NULL) AS max_rows_per_second",
    )


def _build_forecast_examples(
    progress: DataFrame, min_events: int, holdout_divisor: int
) -> DataFrame:
    """Build lag features (``level``, ``steps``) and a label for each event after a run's first."""

    def lagged_rate(lag: int) -> str:
        return f"coalesce(try_element_at(history, -{lag}), get(history, 0))"

    def clipped_log_ratio(rate: str) -> str:
        return f"greatest(-{_MAX_STEP}D, least({_MAX_STEP}D, ln({rate}) - ln(level)))"

    rate = F.col("input_rows_per_second").alias("actual_rate")
    events = deduplicate_events(progress, "query_id", "run_id", rate).filter(
        is_finite("actual_rate") & (F.col("actual_rate") > 0)
    )
    timeline = Timeline(RUN_KEY)
    numbered_events = materialize(
        with_running_values(
            events, timeline, {"place": total(F.lit(1))}, final={"events": "place"}
        )
    )
    return (
        with_history(numbered_events, timeline, "actual_rate", _LAGS)
        .filter("place > 1")
        .selectExpr(
            "*",
            f"sort_array(array({lagged_rate(1)}, {lagged_rate(2)}, {lagged_rate(3)}))[1] AS level",
        )
        .selectExpr(
            *events.columns,
            f"{lagged_rate(1)} AS previous_rate",
            f"events >= {min_events} AND place > events - events DIV {holdout_divisor} AS held_out",
            "level",
            f"array({', '.join(clipped_log_ratio(lagged_rate(lag)) for lag in range(1, _LAGS + 1))}) AS steps",
            f"{clipped_log_ratio('actual_rate')} AS label",
        )
    )


def input_rate_forecast(
    progress: DataFrame, min_events: int = 20, holdout_divisor: int = 5
) -> DataFrame:
    """Forecast the input rate one step ahead for the holdout events of each run.

    The holdout is the last ``1 / holdout_divisor`` of each run with at least ``min_events`` events.
    A forecast starts from the median of the last three rates. A single ridge regression, fitted on
    the fleet's remaining events, adjusts it using the last eight rates relative to that median.
    """
    examples = materialize(
        _build_forecast_examples(progress, min_events, holdout_divisor)
    ).withColumn("features", array_to_vector(F.col("steps")))
    training = examples.filter("NOT held_out")
    holdout = examples.filter("held_out")
    if training.filter("label != 0").isEmpty():
        predictions = holdout.withColumn("prediction", F.lit(0.0))
    else:
        regression = LinearRegression(solver="normal", regParam=1e-3)
        predictions = regression.fit(training).transform(holdout)
    return predictions.selectExpr(
        "reporter_id",
        "ts",
        "seq",
        "query_id",
        "run_id",
        "actual_rate",
        "previous_rate",
        "level * exp(prediction) AS forecast_rate",
    )
