"""Builds a metrics sink's reports, either as labelled samples or as push requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmetrics.functions.addresses import LABELS
from fleetmetrics.functions.names import YARN_PREFIXES
from fleetmetrics.operators.exposition import registry_bodies, with_text_labels
from fleetmetrics.operators.labels import (
    attach_labels,
    known_executors,
    with_address,
    with_reporter_settings,
)
from fleetmetrics.operators.registry import (
    REPORT_KEY,
    SAMPLE_COLUMNS,
    partition_by_report,
    reported_readings,
    to_samples,
)
from fleetmetrics.storage.scratch import materialize

PUSHED_SAMPLE_COLUMNS = (
    "family",
    "metric_type",
    "help_text",
    "sample_name",
    "label_text",
    "sample_value",
)


def with_sink_address(
    df: DataFrame,
    readings: DataFrame,
    reporters: DataFrame,
    prefixes: Sequence[str] = YARN_PREFIXES,
    default_gateway: str | None = None,
) -> DataFrame:
    """Apply `with_address` using executor labels computed eagerly from ``readings``."""
    labelled = with_reporter_settings(
        df, materialize(known_executors(readings, prefixes)), "executor"
    )
    return with_address(labelled, reporters, default_gateway)


def labelled_report(
    readings: DataFrame, reporters: DataFrame, prefixes: Sequence[str] = YARN_PREFIXES
) -> DataFrame:
    """Return each report's samples with the job name and grouping labels, deduplicating families."""
    executors = known_executors(readings, prefixes)
    labelled = attach_labels(
        reported_readings(readings, prefixes), reporters, executors
    )
    return to_samples(labelled).select(
        *REPORT_KEY, "raw_name", *SAMPLE_COLUMNS, "job", *LABELS
    )


def report_requests(
    readings: DataFrame,
    reporters: DataFrame,
    prefixes: Sequence[str] = YARN_PREFIXES,
    default_gateway: str | None = None,
) -> DataFrame:
    """Build one push request per report, with its ``body``, ``gateway`` and ``url``."""
    named_readings = reported_readings(partition_by_report(readings), prefixes)
    bodies = registry_bodies(named_readings, partitioned=True).select(
        *REPORT_KEY, "body"
    )
    return with_sink_address(bodies, readings, reporters, prefixes, default_gateway)


def runtime_samples(jvm_samples: DataFrame) -> DataFrame:
    """Deduplicate the standard JVM runtime samples, which are exported unchanged."""
    renamed = jvm_samples.withColumnRenamed("metric_family", "family")
    return renamed.select(*REPORT_KEY, *PUSHED_SAMPLE_COLUMNS).distinct()


def union_with_push_kind(jvm_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Union a report's JVM and registry rows, adding a ``push_kind`` that sorts in send order."""
    return jvm_df.withColumn("push_kind", F.lit("jvm")).unionByName(
        registry_df.select(*jvm_df.columns).withColumn("push_kind", F.lit("registry"))
    )


def full_report(jvm_samples: DataFrame, named_readings: DataFrame) -> DataFrame:
    """Combine `runtime_samples` output and named readings into the samples of both pushes."""
    return union_with_push_kind(
        jvm_samples, with_text_labels(to_samples(named_readings))
    )
