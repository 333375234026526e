"""Resolves the grouping labels and push address of each reporter."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmetrics.functions.addresses import JOB_NAME, LABELS, push_url
from fleetmetrics.functions.names import (
    YARN_PREFIXES,
    executor_segment,
    has_executor_segment,
)
from fleetmetrics.operators.joins import join_lookup_table
from fleetmetrics.storage.scratch import materialize

# Defaults for null settings and unknown reporters. Settings not listed here stay null.
_DEFAULTS = {
    "driver": "undefined",
    "cluster_id": "undefined",
    "instance": "undefined",
    "query_stats": True,
}

# Labels taken from process settings. The executor label is parsed from metric names instead.
SET_LABELS = tuple(label for label in LABELS if label != "executor")


def _with_defaults(df: DataFrame, settings: Sequence[str]) -> DataFrame:
    defaults = {name: _DEFAULTS[name] for name in settings if name in _DEFAULTS}
    return df.fillna(defaults) if defaults else df


def with_reporter_settings(
    df: DataFrame,
    reporters: DataFrame,
    *settings: str,
    how: str = "left",
    extra_join_keys: Sequence[str] = (),
) -> DataFrame:
    """Add the ``settings`` columns of each row's reporter. An inner join drops unknown reporters."""
    keys = ["reporter_id", *extra_join_keys]
    return _with_defaults(
        join_lookup_table(df, reporters.select(*keys, *settings), keys, how), settings
    )


def is_executor_gauge(prefixes: Sequence[str] = YARN_PREFIXES) -> Column:
    """Check whether a reading is a gauge whose name identifies its executor."""
    return (F.col("kind") == "gauge") & has_executor_segment("raw_name", prefixes)


def executor_labels(
    readings: DataFrame, prefixes: Sequence[str] = YARN_PREFIXES
) -> DataFrame:
    """Return each reporter's ``executor`` from its earliest executor gauge, or null if none."""
    gauge = F.when(is_executor_gauge(prefixes), F.struct("ts", "seq", "raw_name"))
    return (
        readings.groupBy("reporter_id")
        .agg(F.min(gauge).alias("first_gauge"))
        .select(
            "reporter_id", executor_segment("first_gauge.raw_name").alias("executor")
        )
    )


def known_executors(
    readings: DataFrame, prefixes: Sequence[str] = YARN_PREFIXES
) -> DataFrame:
    """Return non-null `executor_labels`, filtering first so the scan can skip other readings."""
    return executor_labels(readings.filter(is_executor_gauge(prefixes)), prefixes)


def with_address(
    df: DataFrame, reporters: DataFrame, default_gateway: str | None = None
) -> DataFrame:
    """Add the ``gateway`` and ``url`` of each row's reporter.

    The ``executor`` column, if present, is used in the URL and then dropped. Unknown reporters and
    those without a gateway fall back to ``default_gateway``, if provided.
    """
    if "executor" not in df.columns:
        df = df.withColumn("executor", F.lit(None).cast("string"))
    return (
        with_reporter_settings(df, reporters, "gateway", *SET_LABELS)
        .withColumn("gateway", F.coalesce("gateway", F.lit(default_gateway)))
        .withColumn("url", push_url())
        .drop(*LABELS)
    )


def push_addresses(
    reporters: DataFrame, executors: DataFrame | None = None, job: str = JOB_NAME
) -> DataFrame:
    """Return the ``gateway``, labels and ``url`` of every reporter in either table.

    Omit ``executors`` for listeners, which never have an executor label.
    """
    if executors is None:
        labelled = reporters.withColumn("executor", F.lit(None).cast("string"))
    else:
        labelled = reporters.join(executors, "reporter_id", "full")
    return _with_defaults(labelled, SET_LABELS).select(
        "reporter_id", "gateway", *LABELS, push_url(job).alias("url")
    )


def attach_labels(
    df: DataFrame,
    reporters: DataFrame,
    executors: DataFrame | None = None,
    job: str = JOB_NAME,
) -> DataFrame:
    """Add ``job`` and the five grouping labels in one join. ``executors`` is evaluated eagerly."""
    reporter_labels = push_addresses(reporters, executors).drop("url")
    if executors is not None:
        reporter_labels = materialize(reporter_labels)
    return with_reporter_settings(
        df.withColumn("job", F.lit(job)), reporter_labels, *LABELS
    )
