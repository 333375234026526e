"""Detects overlaps among closed time intervals without a pairwise self-join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmetrics.operators.timelines import (
    Timeline,
    running_max,
    running_last,
    with_running_values,
    total,
)
from fleetmetrics.storage.scratch import materialize


def with_overlap_group(
    intervals: DataFrame, keys: Sequence[str], id_col: str, start_col: str, end_col: str
) -> DataFrame:
    """Add ``leader``, the ID of the first interval in each transitively overlapping group."""
    timeline = Timeline(keys, [start_col, id_col])
    with_max_end = with_running_values(
        intervals,
        timeline,
        {"reach": running_max(F.col(end_col))},
        include_current=False,
    )
    new_group_id = F.expr(f"IF(reach IS NULL OR {start_col} > reach, {id_col}, NULL)")
    return with_running_values(
        with_max_end, timeline, {"leader": running_last(new_group_id)}
    ).drop("reach")


def _rank_intervals(
    intervals: DataFrame, keys: Sequence[str], id_col: str, start_col: str, end_col: str
) -> DataFrame:
    """Rank intervals by start time within each key, dropping keys with only one interval.

    ``peers`` is the key's interval count. The interval at rank ``place`` overlaps the later
    intervals up to rank ``last_place``, and none after that.
    """
    endpoints = intervals.selectExpr(
        *keys, id_col, f"stack(2, {start_col}, false, {end_col}, true) AS (ts, closes)"
    )
    running_counts = with_running_values(
        endpoints,
        Timeline(keys, ["ts", "closes", id_col]),
        {"started": total(F.expr("IF(closes, 0, 1)"))},
        final={"peers": "started"},
    )
    return (
        running_counts.filter("peers > 1")
        .groupBy(*keys, id_col, "peers")
        .agg(F.min("started").alias("place"), F.max("started").alias("last_place"))
    )


def count_overlaps(
    intervals: DataFrame, keys: Sequence[str], id_col: str, start_col: str, end_col: str
) -> DataFrame:
    """Count each interval's overlaps within its key, omitting intervals that have none.

    Returns the count as ``overlaps`` and the smallest overlapping ID as ``least_overlapping``.

    Ranks are grouped into blocks of size 1, 2, 4, ... as in a segment tree. An interval belongs to
    one block per level and covers the later intervals it overlaps with at most two blocks per
    level. Every overlapping pair matches in exactly one block, which one belongs to and the other
    covers, so per-block aggregates account for all pairs in O(n log n) rows.
    """
    blocks = materialize(
        _rank_intervals(intervals, keys, id_col, start_col, end_col)
        .selectExpr("*", "explode(sequence(0, int(log2(peers)))) AS level")
        .selectExpr(
            "*",
            "shiftright(place, level) AS own",
            "shiftright(place, level) + 1 AS low",
            "shiftright(last_place + 1, level) AS high",
        )
        .selectExpr(
            *keys,
            id_col,
            "level",
            """stack(3,
                own, false,
                IF(low < high AND bit_get(low, 0) = 1, low, NULL), true,
                IF(low < high AND bit_get(high, 0) = 1, high - 1, NULL), true
            ) AS (block, covers)""",
        )
        .filter("block IS NOT NULL")
    )
    block_keys = [*keys, "level", "block"]
    counterpart_stats = (
        blocks.groupBy(*block_keys, "covers")
        .agg(F.count("*").alias("overlaps"), F.min(id_col).alias("least_overlapping"))
        .withColumn("covers", ~F.col("covers"))
    )
    return (
        blocks.join(counterpart_stats, [*block_keys, "covers"])
        .groupBy(id_col)
        .agg(
            F.sum("overlaps").alias("overlaps"),
            F.min("least_overlapping").alias("least_overlapping"),
        )
    )
