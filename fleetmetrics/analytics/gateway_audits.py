"""Gateway audits based on the push log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmetrics.functions.addresses import GROUPING_KEY
from fleetmetrics.functions.times import MINUTE, seconds_between
from fleetmetrics.operators.timelines import Timeline, with_running_values, total


def family_conflicts(gateway_samples: DataFrame) -> DataFrame:
    """Find metric families with conflicting types or help texts, which flood a gateway's log."""
    metadata = F.expr("struct(metric_type, coalesce(help_text, '') AS help_text)")
    most_common = F.min(F.struct(-F.col("group_count"), "metric_type", "help_text"))
    return (
        # Within a group, each family comes from a single push, so push_id identifies the group.
        gateway_samples.groupBy("push_id", "gateway", "family")
        .agg(F.min_by(metadata, "line_no").alias("declared"))
        .groupBy("gateway", "family", "declared.metric_type", "declared.help_text")
        .agg(F.count("*").alias("group_count"))
        .groupBy("gateway", "family")
        .agg(
            F.sum("group_count").alias("group_count"),
            F.count_distinct("metric_type").alias("metric_types"),
            F.count_distinct("help_text").alias("help_texts"),
            most_common["metric_type"].alias("usual_type"),
            most_common["help_text"].alias("usual_help"),
            (F.sum("group_count") - F.max("group_count")).alias("deviating_groups"),
        )
        .filter("deviating_groups > 0")
    )


def stale_groups(
    targets: DataFrame, gateway_samples: DataFrame, idle_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Find groups that no longer receive pushes and count the samples still served for them.

    Idle time is measured against the latest logged push, not wall-clock time.
    """
    pushes = targets.filter("accepted").selectExpr(*GROUPING_KEY, "ts")
    as_of_ts = targets.agg(F.max("ts")).scalar()
    return (
        pushes.unionByName(
            gateway_samples.select(*GROUPING_KEY, "line_no"), allowMissingColumns=True
        )
        .groupBy(*GROUPING_KEY)
        .agg(
            F.max("ts").alias("last_push_ts"),
            F.count("ts").alias("pushes"),
            F.count("line_no").alias("held_samples"),
        )
        .select(
            *GROUPING_KEY,
            "last_push_ts",
            seconds_between("last_push_ts", as_of_ts).alias("idle_seconds"),
            "pushes",
            "held_samples",
        )
        .filter(F.col("idle_seconds") > idle_seconds)
    )


def push_failure_episodes(targets: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find consecutive push failures per gateway. Any HTTP status below 500 means it is up."""
    pushes = targets.filter("url_ok").selectExpr(
        *GROUPING_KEY, "ts", "push_id", "coalesce(http_status >= 500, true) AS failed"
    )
    # An outage's failures and its recovery push share the same count of earlier non-failed pushes.
    running_aggs = {"answers": total(F.expr("IF(failed, NULL, 1)"))}
    # Use one-second time slices because a few gateways receive the entire fleet's pushes.
    timeline = Timeline(["gateway"], ["ts", "push_id"], F.unix_seconds("ts"))
    return (
        with_running_values(pushes, timeline, running_aggs, include_current=False)
        .groupBy("gateway", "answers")
        .agg(
            F.expr("min_by(push_id, struct(ts, push_id)) AS first_push_id"),
            F.min("ts").alias("start_ts"),
            F.expr("max(ts) FILTER (WHERE failed) AS end_ts"),
            F.count_if("failed").alias("failed_pushes"),
            F.count_distinct(F.when(F.col("failed"), F.struct(*GROUPING_KEY))).alias(
                "groups_hit"
            ),
            F.expr("max(ts) FILTER (WHERE NOT failed) AS recovered_ts"),
        )
        .filter(F.col("failed_pushes") >= min_failures)
        .drop("answers")
    )
