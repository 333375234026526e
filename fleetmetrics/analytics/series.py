"""Time-series analytics on exported samples: rates, cross-process totals and anomaly detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmetrics.functions.evaluation import evaluate_once
from fleetmetrics.functions.names import is_valid_name
from fleetmetrics.functions.numbers import counter_increase
from fleetmetrics.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    period_number,
    period_start,
)
from fleetmetrics.operators.grouping import first_per_key, descending_order
from fleetmetrics.operators.labels import with_reporter_settings
from fleetmetrics.operators.registry import (
    REPORT_KEY,
    SERIES_KEY,
    finite_values,
    with_plain_name,
)
from fleetmetrics.operators.timelines import Timeline, with_history, with_previous


def meter_rates(readings: DataFrame) -> DataFrame:
    """Compute each meter's increase and rate by minute, accounting for counter resets.

    The delta between two readings is attributed entirely to the minute of the later reading.
    """
    counts = (
        readings.filter(
            F.expr("kind = 'meter' AND metric_count IS NOT NULL")
            & is_valid_name("raw_name")
        )
        .select(*REPORT_KEY, "raw_name", "metric_count")
        .distinct()
    )
    increase = F.sum(
        counter_increase(F.col("previous.metric_count"), F.col("metric_count"))
    )
    elapsed_seconds = F.sum(micros_between("previous.ts", "ts")) / MICROS_PER_SECOND
    minute_rates = (
        with_previous(counts, Timeline(SERIES_KEY), "ts", "metric_count")
        .filter("previous IS NOT NULL")
        .groupBy(*SERIES_KEY, period_start("ts", MINUTE).alias("minute_start"))
        .agg(
            increase.alias("increase"),
            F.expr("count_if(metric_count < previous.metric_count) AS resets"),
            F.try_divide(increase, elapsed_seconds).alias("per_second"),
        )
    )
    return with_plain_name(minute_rates.withColumn("kind", F.lit("meter"))).select(
        *SERIES_KEY, "sample_name", "minute_start", "increase", "resets", "per_second"
    )


def cluster_gauge_totals(
    readings: DataFrame, reporters: DataFrame, lookback_minutes: int = 5
) -> DataFrame:
    """Sum each gauge across a cluster's processes at every minute boundary.

    Processes report at different times, so each series' latest value is forward-filled for up to
    ``lookback_minutes``.
    """
    ts_minus_one_micro = F.expr("timestamp_micros(unix_micros(ts) - 1)")
    values = finite_values(readings, ["gauge", "counter"]).withColumn(
        "minute", period_number(ts_minus_one_micro, MINUTE) + 1
    )
    # Downsample to at most one row per series per minute, regardless of reporting frequency.
    per_minute = first_per_key(
        values, [*SERIES_KEY, "minute"], descending_order("ts", "seq")
    )
    next_minute = F.lead("minute").over(
        Window.partitionBy(*SERIES_KEY).orderBy("minute")
    )
    validity_intervals = with_plain_name(per_minute).withColumn(
        "until", F.least(next_minute, F.col("minute") + lookback_minutes) - 1
    )
    return (
        with_reporter_settings(validity_intervals, reporters, "cluster_id")
        .withColumn("live", F.explode(F.sequence("minute", "until")))
        .withColumn("at_ts", F.timestamp_seconds(F.col("live") * MINUTE))
        .groupBy("cluster_id", "sample_name", "at_ts")
        .agg(
            F.count("*").alias("series_count"),
            F.sum("sample_value").alias("total_value"),
            F.max("sample_value").alias("max_value"),
        )
    )


def gauge_anomalies(
    readings: DataFrame, window_size: int = 15, threshold: float = 8
) -> DataFrame:
    """Return gauge values over ``threshold`` median absolute deviations from the rolling median."""

    def median(values: Column) -> Column:
        return evaluate_once(F.get(F.sort_array(values), window_size // 2))

    if window_size % 2 == 0:
        raise ValueError(
            f"a history needs a middle value, so it cannot hold {window_size}"
        )
    values = finite_values(readings, ["gauge"]).drop("kind").distinct()
    deviations = F.array(
        *(F.expr(f"abs(history[{i}] - baseline)") for i in range(window_size))
    )
    anomalies = (
        with_history(values, Timeline(SERIES_KEY), "sample_value", window_size)
        .filter(F.size("history") == window_size)
        .withColumn("baseline", median(F.col("history")))
        .withColumn("spread", median(deviations))
        .filter(f"spread > 0 AND abs(sample_value - baseline) > {threshold} * spread")
    )
    return with_plain_name(anomalies.withColumn("kind", F.lit("gauge"))).selectExpr(
        *REPORT_KEY,
        "raw_name",
        "sample_name",
        "sample_value",
        "baseline",
        "spread",
        "(sample_value - baseline) / spread AS score",
    )
