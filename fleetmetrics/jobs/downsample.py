"""Maintain a five-minute rollup of all samples for long-term retention."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmetrics.functions.numbers import is_finite
from fleetmetrics.functions.times import HOUR, MINUTE, period_number, period_start
from fleetmetrics.operators.grouping import Rollup
from fleetmetrics.operators.registry import (
    deduplicate_readings,
    to_samples,
    with_family,
)
from fleetmetrics.sources.tables import read_table
from fleetmetrics.storage.kept_table import TransactionalTable, partition_by_hour
from fleetmetrics.storage.loads import arrived_in_hours, changed_hours
from fleetmetrics.storage.scratch import materialize, scratch_folder

BUCKET_SECONDS = 5 * MINUTE

_BUCKET_ROLLUP = Rollup(
    keys=("reporter_id", "sample_name", "quantile", "bucket_start"),
    sums=("samples", "sum_value"),
    lows=("min_value",),
    highs=("max_value", "latest"),
)


def _buckets_by_load(readings: DataFrame) -> DataFrame:
    """Compute partial aggregates per bucket and ``arrival_hour``."""
    arrivals = readings.withColumn("arrival_hour", period_number("received_at", HOUR))
    return (
        to_samples(with_family(deduplicate_readings(arrivals, keep=["arrival_hour"])))
        .filter(is_finite("sample_value"))
        .withColumn("bucket_start", period_start("ts", BUCKET_SECONDS))
        .selectExpr(
            "arrival_hour",
            *_BUCKET_ROLLUP.keys,
            "1L AS samples",
            *(
                f"sample_value AS {column}"
                for column in ("sum_value", "min_value", "max_value")
            ),
            "struct(ts, seq, raw_name, sample_value) AS latest",
        )
        .transform(replace(_BUCKET_ROLLUP, keys=(*_BUCKET_ROLLUP.keys, "arrival_hour")))
    )


def _with_totals(partials: DataFrame) -> DataFrame:
    """Aggregate to one row per bucket, retaining each hour's partial so it can be replaced."""
    return partials.groupBy(*_BUCKET_ROLLUP.keys).agg(
        *_BUCKET_ROLLUP.aggregates,
        F.collect_list(F.struct(*partials.drop(*_BUCKET_ROLLUP.keys).columns)).alias(
            "parts"
        ),
    )


def _upsert_hour(
    rollup: TransactionalTable,
    pending: DataFrame,
    hour: int,
    partitions: list[str],
    load_id: str,
) -> None:
    """Upsert one arrival hour's partial aggregates into the buckets in ``partitions``."""
    is_target_hour = F.col("arrival_hour") == hour
    updates = pending.filter(is_target_hour)

    def merge_partials(existing: DataFrame) -> DataFrame:
        other_hours = existing.select(*_BUCKET_ROLLUP.keys, F.inline("parts")).filter(
            ~is_target_hour
        )
        return _with_totals(other_hours.unionByName(updates))

    rollup.merge(_with_totals(updates).limit(0), merge_partials, partitions, load_id)


def downsample_merge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    received_before: datetime | None = None,
) -> DataFrame:
    """Incrementally merge each arrival hour with new data into the ``rollup`` table, in order.

    A late reading updates its event-time bucket, and only affected hourly partitions are rewritten.
    Duplicates of a reading share its first arrival time, so they fall in the same load. Merged
    hours may be removed from the input, but never partially. Pass ``received_before`` to defer
    incomplete hours.
    """
    output_dir = output_dir or scratch_folder(spark, "downsample")
    rollup = TransactionalTable(
        spark, f"{output_dir}/rollup", partition_by_hour("bucket_start")
    )
    readings = read_table(spark, input_dir, "readings")
    if received_before is not None:
        readings = readings.filter(
            F.col("received_at") < period_start(F.lit(received_before), HOUR)
        )
    loads = changed_hours(readings, ("reporter_id", "seq", "raw_name"), rollup.loads)

    # Aggregate the readings for all pending hours in a single pass.
    pending = materialize(_buckets_by_load(readings.filter(arrived_in_hours(loads))))
    bucket_hours = F.collect_set(period_number("bucket_start", HOUR).cast("string"))
    affected_partitions = dict(
        pending.groupBy("arrival_hour").agg(bucket_hours).collect()
    )
    for hour, load_id in loads.items():
        _upsert_hour(rollup, pending, hour, affected_partitions.get(hour, []), load_id)
    if not rollup.loads:
        rollup.append(_with_totals(pending), "empty")

    return rollup.read().selectExpr(
        *_BUCKET_ROLLUP.keys,
        "samples",
        "min_value",
        "max_value",
        "sum_value / samples AS mean_value",
        "latest.sample_value AS latest_value",
    )
