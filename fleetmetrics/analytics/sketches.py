"""Bounded-size sketches for aggregations that are too expensive to compute exactly on every run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmetrics.functions.names import metric_name, is_valid_name
from fleetmetrics.functions.times import HOUR, period_start, seconds_between
from fleetmetrics.operators.instruments import INSTRUMENT_KEY
from fleetmetrics.operators.joins import join_lookup_table
from fleetmetrics.operators.labels import with_reporter_settings
from fleetmetrics.operators.quantiles import cumulative_weights, quantile_columns
from fleetmetrics.operators.registry import (
    IS_SUMMARY,
    QUANTILES,
    SECONDS_PER_NANOSECOND,
    SERIES_KEY,
    VALUE_COLUMNS,
    to_samples,
    filter_valid_readings,
    with_family,
)
from fleetmetrics.storage.scratch import materialize

# These sizes give about 0.4% rank error (KLL) and 0.8% distinct-count error (HLL).
_KLL_SIZE = 800
_HLL_BITS = 14

_ROLLUP_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
_FREQUENCY_SHARDS = 64


def _distinct_summary_observations(observations: DataFrame) -> DataFrame:
    return observations.filter(IS_SUMMARY).distinct()


def approx_observation_quantiles(
    observations: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate six quantiles per histogram and timer, with rank error at most ``n / accuracy``."""
    probabilities = [float(quantile) for quantile in QUANTILES.values()]
    return (
        _distinct_summary_observations(observations)
        .groupBy(*INSTRUMENT_KEY)
        .agg(
            F.count("*").alias("metric_count"),
            F.percentile_approx(
                F.col("amount").cast("double"), probabilities, accuracy
            ).alias("values"),
        )
        .selectExpr(
            *INSTRUMENT_KEY,
            "metric_count",
            *(f"values[{index}] AS {column}" for index, column in enumerate(QUANTILES)),
        )
    )


def decayed_quantiles(
    observations: DataFrame, decay_per_second: float = 0.015
) -> DataFrame:
    """Compute weighted quantiles, with weights decaying exponentially by observation age.

    A live histogram estimates these from a random sample; this uses every observation. Age is
    relative to the instrument's latest observation, so weights never overflow.
    """
    last_seen = (
        observations.filter(IS_SUMMARY)
        .groupBy(*INSTRUMENT_KEY)
        .agg(F.max("ts").alias("last_ts"))
    )
    weight = F.exp(-decay_per_second * seconds_between("ts", "last_ts"))
    histogram = (
        join_lookup_table(
            _distinct_summary_observations(observations),
            materialize(last_seen),
            INSTRUMENT_KEY,
        )
        .groupBy(*INSTRUMENT_KEY, "last_ts", "amount")
        .agg(F.sum(weight).alias("weight"), F.count("*").alias("measurements"))
    )
    return (
        cumulative_weights(histogram, INSTRUMENT_KEY, "amount")
        .groupBy(*INSTRUMENT_KEY, F.col("last_ts").alias("ts"))
        .agg(
            F.sum("measurements").alias("metric_count"),
            *quantile_columns("double(amount)", QUANTILES),
        )
    )


def _rollup_sketches(
    sketches: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Merge hourly sketches at cluster-hour, cluster and fleet grain."""
    grain = "CASE WHEN cluster_id IS NULL THEN 'fleet' WHEN hour_start IS NULL THEN 'cluster'"
    group_keys = [*keys, "cluster_id", "hour_start"]
    return (
        sketches.groupingSets(
            [group_keys, group_keys[:-1], group_keys[:-2]], *group_keys
        )
        .agg(*aggregates)
        .withColumn("grain", F.expr(f"{grain} ELSE 'hour' END"))
    )


def latency_sketches(observations: DataFrame, reporters: DataFrame) -> DataFrame:
    """Build a mergeable KLL quantile ``sketch`` per timer name, cluster and hour."""
    timings = observations.filter(
        (F.col("kind") == "timer") & is_valid_name("raw_name")
    ).distinct()
    return (
        with_reporter_settings(timings, reporters, "cluster_id")
        .groupBy(
            metric_name("raw_name").alias("metric_name"),
            "cluster_id",
            period_start("ts", HOUR).alias("hour_start"),
        )
        .agg(F.kll_sketch_agg_bigint("amount", _KLL_SIZE).alias("sketch"))
    )


def latency_rollup(sketches: DataFrame) -> DataFrame:
    """Estimate timer quantiles by hour, cluster and fleet from `latency_sketches` output."""
    probabilities = F.lit(list(_ROLLUP_QUANTILES.values()))
    merged_sketch = F.kll_merge_agg_bigint("sketch", _KLL_SIZE).alias("sketch")
    return (
        _rollup_sketches(sketches, ["metric_name"], merged_sketch)
        .withColumn("values", F.kll_sketch_get_quantile_bigint("sketch", probabilities))
        .select(
            "metric_name",
            "grain",
            "cluster_id",
            "hour_start",
            F.kll_sketch_get_n_bigint("sketch").alias("metric_count"),
            *(
                (F.get("values", index) * SECONDS_PER_NANOSECOND).alias(column)
                for index, column in enumerate(_ROLLUP_QUANTILES)
            ),
        )
    )


def series_sketches(readings: DataFrame, reporters: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of distinct exported series per cluster and hour."""
    # Only the presence of a value matters, so pre-aggregate by hour before deriving sample names.
    hourly = (
        filter_valid_readings(readings)
        .groupBy(*SERIES_KEY, "kind", period_start("ts", HOUR).alias("hour_start"))
        .agg(*(F.max(column).alias(column) for column in VALUE_COLUMNS))
    )
    series_hash = F.xxhash64("reporter_id", "sample_name", "quantile")
    return (
        with_reporter_settings(to_samples(with_family(hourly)), reporters, "cluster_id")
        .groupBy("cluster_id", "hour_start")
        .agg(F.hll_sketch_agg(series_hash, _HLL_BITS).alias("sketch"))
    )


def active_series(sketches: DataFrame) -> DataFrame:
    """Estimate active series counts by hour, cluster and fleet from `series_sketches` output."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_series")
    return _rollup_sketches(sketches, [], estimate).select(
        "grain", "cluster_id", "hour_start", "active_series"
    )


def busiest_metrics(observations: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Find the most frequent metric names (heavy hitters) by row count, including duplicates.

    As a fraction of all rows, names with at least twice ``tolerance`` are always returned, names
    below ``tolerance`` never are, and the count error is at most ``tolerance``. Names are hashed
    into shards, each with a frequent-items sketch, so no task has to merge all partial sketches.
    """
    top_k = round(1 / tolerance)
    # A sketch tracking k items has an error below 3 / k of its row count.
    sketch = F.expr(f"approx_top_k(metric_name, {top_k}, {10 * top_k}) AS busiest")
    shards = materialize(
        observations.select(metric_name("raw_name").alias("metric_name"))
        .groupBy(
            F.pmod(F.xxhash64("metric_name"), F.lit(_FREQUENCY_SHARDS)).alias("shard")
        )
        .agg(sketch, F.count("*").alias("shard_rows"))
    )
    total_rows = shards.agg(F.sum("shard_rows")).scalar()
    return shards.select(
        F.inline("busiest").alias("metric_name", "estimated_rows")
    ).filter(F.col("estimated_rows") >= total_rows * 1.5 * tolerance)
