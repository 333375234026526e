"""Check physical query plans for scalability regressions."""

import re

import pytest
from pyspark.sql import functions as F
from fleetmetrics.analytics.offsets import partition_offsets
from fleetmetrics.cli import QUERIES
from fleetmetrics.operators.joins import join_lookup_table
from fleetmetrics.operators.labels import known_executors
from fleetmetrics.operators.timelines import Timeline, with_running_values, total
from fleetmetrics.session import changed_settings
from fleetmetrics.sources.tables import read_table


def get_query_plan(df, capsys, mode="simple"):
    df.explain(mode)
    return capsys.readouterr().out


def create_skewed_df(spark):
    """Create a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(0, 60_000, 1, 16).selectExpr(
        "IF(id % 3 = 0, 0, id % 500) AS key", "timestamp_seconds(id) AS ts", "id AS seq"
    )


def max_partition_share(df, column):
    partition_counts = df.groupBy(F.spark_partition_id()).agg(F.count(column)).collect()
    return max(count for _, count in partition_counts) / sum(
        count for _, count in partition_counts
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("scan_progress_lines", 0),
        ("scan_registry", 1),
        ("scan_push_bodies", 1),
        ("progress_samples", 1),
        ("collect_registry", 1),
        ("labelled_report", 1),
        ("periodic_snapshots", 2),
        ("push_requests", 1),
        ("held_samples", 2),
        ("stalled_queries", 3),
    ],
)
def test_plan_has_expected_shuffles_and_no_costly_operators(
    spark, awkward_dir, capsys, name, shuffles
):
    plan = get_query_plan(QUERIES[name](spark, awkward_dir), capsys)
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python|Arrow", plan)


@pytest.mark.parametrize(
    "name", ["labelled_report", "periodic_snapshots", "held_samples", "slowest_batches"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, awkward_dir, capsys, name):
    plan = get_query_plan(QUERIES[name](spark, awkward_dir), capsys)
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, awkward_dir, capsys):
    rates_plan = get_query_plan(
        QUERIES["meter_rates"](spark, awkward_dir), capsys, "formatted"
    )
    assert "EqualTo(kind,meter)" in rates_plan
    assert "value_text" not in rates_plan
    batches_plan = get_query_plan(
        QUERIES["batches_total"](spark, awkward_dir), capsys, "formatted"
    )
    assert "ReadSchema: struct<reporter_id:bigint>" in batches_plan


def test_only_gauges_are_read_for_executor_labels(spark, awkward_dir, capsys):
    labels_df = known_executors(read_table(spark, awkward_dir, "readings"))
    (pushed_filters,) = re.findall(
        "PushedFilters.*", get_query_plan(labels_df, capsys, "formatted")
    )
    assert (
        "EqualTo(kind,gauge)" in pushed_filters
        and "StringStartsWith(raw_name,application)" in pushed_filters
    )


def test_offset_json_is_parsed_once_per_column(spark, awkward_dir, capsys):
    offsets_df = partition_offsets(read_table(spark, awkward_dir, "progress"))
    assert get_query_plan(offsets_df, capsys).count("from_json") == 2
    assert "from_json" not in get_query_plan(
        QUERIES["offset_gaps"](spark, awkward_dir), capsys
    )


@pytest.fixture
def large_cluster(spark):
    """Simulate a large workload by disabling auto-broadcast and lowering partition size thresholds."""
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with changed_settings(spark, settings):
        yield spark


def test_running_total_splits_skewed_key_across_partitions(large_cluster):
    totals_df = with_running_values(
        create_skewed_df(large_cluster), Timeline(["key"]), {"n": total(F.lit(1))}
    )
    assert max_partition_share(totals_df, "n") < 0.15


def test_lookup_join_and_downstream_distinct_handle_skew(large_cluster, capsys):
    lookup_df = large_cluster.range(500).selectExpr("id AS key", "-id AS setting")
    result_df = join_lookup_table(
        create_skewed_df(large_cluster), lookup_df, ["key"]
    ).distinct()
    assert max_partition_share(result_df, "setting") < 0.15
    assert len(result_df.collect()) == 60_000
    assert "skew=true" in get_query_plan(result_df, capsys)
