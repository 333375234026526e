"""Offset gap and partition skew analysis for streaming query sources. Duplicates count once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmetrics.functions.evaluation import evaluate_once
from fleetmetrics.operators.progress import deduplicate_events
from fleetmetrics.operators.timelines import Timeline, with_previous
from fleetmetrics.storage.scratch import materialize


def _json_object_pattern(value_pattern: str) -> str:
    """Build a regex for a JSON object whose values match ``value_pattern``.

    Comma placement is left for the JSON parser to validate.
    """
    return rf'\s*\{{\s*(?:"(?:[^"\\]++|\\.)*+"\s*:{value_pattern},?\s*)*+\}}\s*'


def _parse_offset_map(json_col: str) -> Column:
    """Parse offsets like ``{"topic": {"0": 17}}`` into a nested map; other formats yield null."""
    pattern = _json_object_pattern(_json_object_pattern(r"\s*-?\d+\s*"))
    offsets = F.from_json(json_col, "map<string, map<string, bigint>>")
    return evaluate_once(F.when(F.col(json_col).rlike(rf"^{pattern}\z"), offsets))


def partition_offsets(progress: DataFrame) -> DataFrame:
    """Return one row per event, source and topic partition that has an end offset.

    ``start_offset`` is null when the batch is the first to read the partition.
    """
    event_cols = ("reporter_id", "ts", "seq", "query_id", "run_id")
    offset_cols = ("sources.start_offset", "sources.end_offset")
    sources = (
        deduplicate_events(progress, "query_id", "run_id", *offset_cols)
        .select(*event_cols, F.posexplode(F.arrays_zip("start_offset", "end_offset")))
        .selectExpr(
            *event_cols, "pos + 1 AS source_no", "col.start_offset", "col.end_offset"
        )
    )
    return (
        sources.withColumn("start_offset", _parse_offset_map("start_offset"))
        .withColumn("end_offset", _parse_offset_map("end_offset"))
        .select("*", F.explode("end_offset").alias("topic", "partitions"))
        .select("*", F.explode("partitions").alias("partition_name", "offset"))
        .selectExpr(
            *event_cols,
            "source_no",
            "topic",
            "partition_name",
            "start_offset[topic][partition_name] AS start_offset",
            "offset AS end_offset",
        )
    )


def offset_gaps(progress: DataFrame) -> DataFrame:
    """Find batches whose start offset differs from the previous batch's end offset.

    A positive ``gap`` means skipped or unreported records; a negative one means replayed records.
    """
    partition_key = ("query_id", "source_no", "topic", "partition_name")
    timeline = Timeline(partition_key, ["ts", "seq", "reporter_id"])
    return (
        with_previous(
            materialize(partition_offsets(progress)), timeline, "end_offset", "run_id"
        )
        .filter("start_offset != previous.end_offset")
        .selectExpr(
            *partition_key,
            "reporter_id",
            "ts",
            "seq",
            "previous.end_offset AS previous_end",
            "start_offset AS next_start",
            "start_offset - previous.end_offset AS gap",
            "run_id != previous.run_id AS after_restart",
        )
    )


def partition_skew(progress: DataFrame) -> DataFrame:
    """Compute skew per query and topic as the ratio of max to mean records per partition."""
    records_desc = F.struct(-F.col("records"), "partition_name")
    return (
        partition_offsets(progress)
        .filter("start_offset IS NOT NULL")
        .groupBy("query_id", "topic", "partition_name")
        .agg(F.expr("sum(greatest(end_offset - start_offset, 0)) AS records"))
        .groupBy("query_id", "topic")
        .agg(
            F.count("*").alias("partition_count"),
            F.sum("records").alias("records"),
            F.min_by("partition_name", records_desc).alias("busiest_partition"),
            F.max("records").alias("busiest_records"),
        )
        .selectExpr(
            "*",
            "try_divide(double(busiest_records) * partition_count, records) AS skew",
        )
    )
