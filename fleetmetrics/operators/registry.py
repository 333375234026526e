"""Converts the readings of a metric registry into samples.

==========  ===========  =====================================================
Kind        Type         Samples
==========  ===========  =====================================================
gauge       gauge        NAME, if the value is a number or a boolean
counter     gauge        NAME, since a registry counter can also decrease
histogram   summary      NAME at six quantiles, and NAME_count
timer       summary      The same, with the quantiles converted to seconds
meter       counter      NAME_total
==========  ===========  =====================================================
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmetrics.functions.evaluation import evaluate_once
from fleetmetrics.functions.names import (
    YARN_PREFIXES,
    may_normalize_to,
    metric_name,
    is_valid_name,
)
from fleetmetrics.functions.numbers import is_finite, parse_number
from fleetmetrics.functions.times import HOUR, period_number
from fleetmetrics.operators.grouping import first_per_key, descending_order
from fleetmetrics.session import task_count

# Metric kinds in report order, and the quantile stored in each column.
KINDS = ("gauge", "counter", "histogram", "timer", "meter")
QUANTILES = {
    "p50": "0.5",
    "p75": "0.75",
    "p95": "0.95",
    "p98": "0.98",
    "p99": "0.99",
    "p999": "0.999",
}
SECONDS_PER_NANOSECOND = 1e-9
# Spark sizes tasks by compressed bytes, which is a poor estimate of the memory readings use.
READINGS_PER_TASK = 400_000

REPORT_KEY = ("reporter_id", "ts", "seq")
SERIES_KEY = ("reporter_id", "raw_name")
SAMPLE_COLUMNS = ("family", "metric_type", "sample_name", "quantile", "sample_value")
IS_SUMMARY = "kind IN ('histogram', 'timer')"

VALUE_COLUMNS = ("gauge_value", "metric_count", *QUANTILES)
_HAS_VALUE = f"""CASE
    WHEN kind = 'gauge' THEN gauge_value IS NOT NULL
    WHEN kind IN ('counter', 'meter') THEN metric_count IS NOT NULL
    WHEN {IS_SUMMARY} THEN coalesce(metric_count, {", ".join(QUANTILES)}) IS NOT NULL
    ELSE false
END"""
_METRIC_TYPE = f"""CASE
    WHEN kind = 'meter' THEN 'counter'
    WHEN {IS_SUMMARY} THEN 'summary'
    ELSE 'gauge'
END"""
_QUANTILE_SCALE = f"""CASE kind
    WHEN 'histogram' THEN 1D
    WHEN 'timer' THEN {SECONDS_PER_NANOSECOND}D
END"""

# Every kind has exactly one non-quantile sample, referred to as its "plain" sample.
_PLAIN_NAME = f"IF({IS_SUMMARY}, family || '_count', family)"
_PLAIN_VALUE = "IF(kind = 'gauge', gauge_value, double(metric_count))"


def registry_order() -> list[Column]:
    """Return the sort order for readings in a report: by kind, then by raw name."""
    return [F.array_position(F.lit(list(KINDS)), F.col("kind")), F.col("raw_name")]


def normalize_names(
    rows: DataFrame, prefixes: Sequence[str] = YARN_PREFIXES
) -> DataFrame:
    """Normalize ``raw_name`` into ``metric_name`` and flag exportable names in ``name_ok``."""
    return rows.withColumns(
        {
            "metric_name": metric_name("raw_name", prefixes),
            "name_ok": is_valid_name("raw_name", prefixes),
        }
    )


def with_values(readings: DataFrame) -> DataFrame:
    """Ensure readings have all `VALUE_COLUMNS`, parsing ``gauge_value`` from ``value_text``.

    Readings generated by this library have no ``value_text`` and only the columns for their own
    kinds, so their missing columns are filled with nulls.
    """
    if "value_text" not in readings.columns:
        missing = [column for column in VALUE_COLUMNS if column not in readings.columns]
        return readings.selectExpr(
            "*", *(f"double(NULL) AS {column}" for column in missing)
        )
    value_type = F.col("value_type")
    boolean = F.expr("CASE value_text WHEN 'true' THEN 1D WHEN 'false' THEN 0D END")
    number = parse_number(F.col("value_text"))
    value = F.when(value_type == "number", number).when(
        value_type == "boolean", boolean
    )
    return readings.withColumn("gauge_value", evaluate_once(value))


def with_rejection_reason(
    readings: DataFrame, prefixes: Sequence[str] = YARN_PREFIXES
) -> DataFrame:
    """Add the ``reason`` a reading produces no sample, or null if the reading is valid."""
    is_null_gauge = "coalesce(value_type, 'null') = 'null'"
    if "value_text" in readings.columns:
        is_null_gauge += " OR value_text IS NULL"
    reason = (
        F.when(~is_valid_name("raw_name", prefixes), "bad_name")
        .when(F.expr(_HAS_VALUE), None)
        .when(~F.col("kind").isin(*KINDS), "unknown_kind")
        .when(F.col("kind") != "gauge", "missing_value")
        .when(F.expr(is_null_gauge), "null_gauge")
        .otherwise("non_numeric_gauge")
    )
    return with_values(readings).withColumn("reason", evaluate_once(reason))


def filter_valid_readings(
    readings: DataFrame,
    prefixes: Sequence[str] = YARN_PREFIXES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return readings that produce a sample, with only the required columns and ``keep``."""
    return (
        with_values(readings)
        .withColumn(
            "usable",
            evaluate_once(F.expr(_HAS_VALUE) & is_valid_name("raw_name", prefixes)),
        )
        .filter("usable")
        .select(*REPORT_KEY, "raw_name", "kind", *VALUE_COLUMNS, *keep)
    )


def with_family(
    readings: DataFrame, prefixes: Sequence[str] = YARN_PREFIXES
) -> DataFrame:
    """Add the exported ``family`` and ``metric_type``, producing named readings."""
    family = F.concat(
        metric_name("raw_name", prefixes), F.expr("IF(kind = 'meter', '_total', '')")
    )
    named_readings = readings.withColumn("family", evaluate_once(family))
    return named_readings.withColumn("metric_type", F.expr(_METRIC_TYPE))


def with_exported_values(named_readings: DataFrame) -> DataFrame:
    """Add ``plain_name`` and ``plain_value``, and convert quantiles to their exported unit."""
    return (
        named_readings.selectExpr(
            "*",
            f"{_PLAIN_NAME} AS plain_name",
            f"{_PLAIN_VALUE} AS plain_value",
            f"{_QUANTILE_SCALE} AS scale",
        )
        .withColumns({column: F.expr(f"{column} * scale") for column in QUANTILES})
        .drop("scale", "gauge_value", "metric_count")
    )


def to_samples(named_readings: DataFrame) -> DataFrame:
    """Explode named readings into one row per sample, without a shuffle.

    The sample columns replace the kind and value columns.
    """
    values = f"IF({IS_SUMMARY}, array(plain_value, {', '.join(QUANTILES)}), array(plain_value))"
    return (
        with_exported_values(named_readings)
        .selectExpr("*", f"posexplode({values}) AS (slot, value)")
        .filter("value IS NOT NULL")
        .withColumns(
            {
                "sample_name": F.expr("IF(slot = 0, plain_name, family)"),
                "quantile": F.get(F.lit([None, *QUANTILES.values()]), "slot"),
                "sample_value": F.col("value"),
            }
        )
        .drop("slot", "value", "kind", "plain_name", "plain_value", *QUANTILES)
    )


def export_samples(
    readings: DataFrame, prefixes: Sequence[str] = YARN_PREFIXES
) -> DataFrame:
    """Convert batch or streaming readings to samples. Duplicates are preserved."""
    return to_samples(with_family(filter_valid_readings(readings, prefixes), prefixes))


def _reading_task_count(readings: DataFrame) -> int:
    return task_count(readings.sparkSession, readings.count(), READINGS_PER_TASK)


def deduplicate_readings(
    readings: DataFrame,
    prefixes: Sequence[str] = YARN_PREFIXES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate the output of `filter_valid_readings`.

    Batch input is counted eagerly to size the partitions, then partitioned by series and hour so
    that a downstream aggregation by series shuffles little data.
    """
    valid_readings = filter_valid_readings(readings, prefixes, keep)
    if readings.isStreaming:
        return valid_readings.distinct()
    return (
        valid_readings.withColumn("_hour", period_number("ts", HOUR))
        .repartition(_reading_task_count(readings), *SERIES_KEY, "_hour")
        .distinct()
        .drop("_hour")
    )


def collect_registry(
    readings: DataFrame,
    prefixes: Sequence[str] = YARN_PREFIXES,
    kinds: Sequence[str] = KINDS,
) -> DataFrame:
    """Convert distinct readings of the given kinds to samples, keeping any name collisions."""
    filtered = readings.filter(F.col("kind").isin(*kinds))
    return to_samples(with_family(deduplicate_readings(filtered, prefixes), prefixes))


def partition_by_report(readings: DataFrame) -> DataFrame:
    """Repartition by report key, counting the readings eagerly to bound partition size."""
    return readings.repartition(_reading_task_count(readings), *REPORT_KEY)


def reported_readings(
    readings: DataFrame,
    prefixes: Sequence[str] = YARN_PREFIXES,
    *,
    by_series: bool = False,
) -> DataFrame:
    """Return the first named reading in registry order for each report and family.

    The gateway rejects a body that repeats a family. The same step also removes duplicate rows.
    Set ``by_series`` to partition by series and hour for a downstream aggregation by series.
    """
    named_readings = with_family(filter_valid_readings(readings, prefixes), prefixes)
    if not by_series:
        return first_per_key(named_readings, [*REPORT_KEY, "family"], registry_order())
    with_hour = named_readings.withColumn("_hour", period_number("ts", HOUR))
    repartitioned = with_hour.repartition(
        _reading_task_count(readings), "reporter_id", "family", "_hour"
    )
    return first_per_key(
        repartitioned, [*REPORT_KEY, "family", "_hour"], registry_order()
    ).drop("_hour")


def get_latest_readings(
    readings: DataFrame, prefixes: Sequence[str] = YARN_PREFIXES
) -> DataFrame:
    """Return the latest `reported_readings` row per reporter and family, i.e. the gateway state.

    Only the latest reading per series and kind can qualify, so only those names are normalized.
    """
    latest_first = descending_order("ts", "seq")
    candidates = first_per_key(
        filter_valid_readings(readings, prefixes), [*SERIES_KEY, "kind"], latest_first
    )
    named_readings = with_family(candidates, prefixes)
    return first_per_key(
        named_readings, ["reporter_id", "family"], [*latest_first, *registry_order()]
    )


def finite_values(
    readings: DataFrame,
    kinds: Sequence[str] = KINDS,
    prefixes: Sequence[str] = YARN_PREFIXES,
) -> DataFrame:
    """Return finite non-quantile sample values for the given kinds. Duplicates are preserved.

    Sample names are omitted because name normalization is expensive. Reduce the rows first, then
    call `with_plain_name` on the result.
    """
    is_valid = is_finite("sample_value") & is_valid_name("raw_name", prefixes)
    return (
        with_values(readings.filter(F.col("kind").isin(*kinds)))
        .selectExpr(*REPORT_KEY, "raw_name", "kind", f"{_PLAIN_VALUE} AS sample_value")
        .withColumn("usable", evaluate_once(is_valid))
        .filter("usable")
        .drop("usable")
    )


def with_plain_name(
    rows: DataFrame, prefixes: Sequence[str] = YARN_PREFIXES
) -> DataFrame:
    """Add the non-quantile ``sample_name``, derived from ``raw_name`` and ``kind``."""
    return with_family(rows, prefixes).selectExpr(
        *rows.columns, f"{_PLAIN_NAME} AS sample_name"
    )


def prefilter_by_sample_names(
    readings: DataFrame, sample_names: Collection[str]
) -> DataFrame:
    """Apply a cheap filter that drops most readings that cannot match ``sample_names``."""
    base_names = {
        name.removesuffix(suffix)
        for name in sample_names
        for suffix in ("_total", "_count")
    }
    return readings.filter(may_normalize_to("raw_name", base_names))


def finite_samples(
    readings: DataFrame, *names: str, prefixes: Sequence[str] = YARN_PREFIXES
) -> DataFrame:
    """Return finite non-quantile samples with the given exported names, preserving duplicates."""
    values = finite_values(prefilter_by_sample_names(readings, names), KINDS, prefixes)
    return with_plain_name(values, prefixes).filter(F.col("sample_name").isin(*names))
