"""Scalability tests: work per task stays bounded and shuffles of bulk data are minimized."""

import pytest
from pyspark.sql import functions as F

from fleetmetrics.analytics import export_audits, releases
from fleetmetrics.cli import QUERIES
from fleetmetrics.jobs import downsample
from fleetmetrics.operators import registry
from fleetmetrics.operators.reports import report_requests
from fleetmetrics.plans import sink
from fleetmetrics.session import changed_settings
from fleetmetrics.sources import push_log
from fleetmetrics.sources.tables import SCHEMAS, read_table, read_tables
from fleetmetrics.storage import splits
from tests import support
from tests.support import (
    assert_frames_equal,
    make_gauge,
    run_reference_query,
    write_tables,
)


def write_fleet(folder, **tables):
    """Write the given tables and create the rest empty, since the reference SQL requires them."""
    return write_tables(folder, **{name: [] for name in SCHEMAS} | tables)


@pytest.fixture
def unmerged(spark):
    """Yield a session with AQE coalescing disabled, so small partitions behave like large ones."""
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield spark


@pytest.fixture
def steady_dir(spark, tmp_path):
    """Write three gauges from one process, sampled every second for five minutes."""
    readings = [
        make_gauge(second, name, second) for second in range(300) for name in "abc"
    ]
    reporters = [support.make_reporter(1, driver="d")]
    return write_fleet(tmp_path / "in", readings=readings, reporters=reporters)


@pytest.fixture
def widest_stage(spark, request):
    """Yield a function that returns the maximum task count of any stage the test has run."""
    sc = spark.sparkContext
    job_group = request.node.name
    tracker = sc.statusTracker()

    def get_max_task_count():
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stages = (tracker.getStageInfo(stage) for job in jobs for stage in job.stageIds)
        return max(stage.numTasks for stage in stages if stage)

    sc.setLocalProperty("spark.jobGroup.id", job_group)
    yield get_max_task_count
    sc.setLocalProperty("spark.jobGroup.id", None)


def capture_input_frames(monkeypatch, module, name):
    """Spy on a module's function and return a list that collects each call's first argument."""
    captured, original = [], getattr(module, name)
    monkeypatch.setattr(
        module, name, lambda *args: captured.append(args[0]) or original(*args)
    )
    return captured


def max_tasks_per_series(df):
    task_counts = (
        df.select("raw_name", F.spark_partition_id())
        .distinct()
        .groupBy("raw_name")
        .count()
    )
    return max(count for _, count in task_counts.collect())


def test_run_comparison_materializes_one_row_per_series_hour(
    spark, steady_dir, monkeypatch
):
    materialized_dfs = capture_input_frames(monkeypatch, releases, "materialize")
    assert_frames_equal(
        QUERIES["run_comparison"](spark, steady_dir),
        run_reference_query(steady_dir, "run_comparison"),
    )
    assert max(df.count() for df in materialized_dfs) == 3


def test_run_comparison_matches_reference_for_large_and_small_runs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(releases, "VALUES_PER_TASK", 5)
    run_sizes = {1: 3, 2: 12, 3: 4, 4: 5}
    readings = [
        make_gauge(100 * run + second, "a", second * run % 7, reporter_id=run)
        for run, size in run_sizes.items()
        for second in range(size)
    ]
    reporters = [
        support.make_reporter(run, driver="d", job_id=str(run)) for run in run_sizes
    ]
    data_dir = write_fleet(tmp_path, readings=readings, reporters=reporters)
    input_dfs = capture_input_frames(monkeypatch, releases, "_ranked_in_bands")
    assert_frames_equal(
        QUERIES["run_comparison"](spark, data_dir),
        run_reference_query(data_dir, "run_comparison"),
    )
    assert {row.run_label for row in input_dfs[0].collect()} == {"2", "3"}


def test_downsample_keeps_each_bucket_in_one_partition(
    unmerged, steady_dir, monkeypatch
):
    input_dfs = capture_input_frames(monkeypatch, downsample, "to_samples")
    rollup = downsample.downsample_merge(unmerged, steady_dir)
    support.assert_rows_equal(rollup, "samples latest_value", [(300, 299)] * 3)
    assert max_tasks_per_series(input_dfs[0]) == 1


def test_parsing_parallelism_scales_with_payload_size(
    spark, tmp_path, monkeypatch, widest_stage
):
    body = "# TYPE a gauge\na 1\n"
    monkeypatch.setattr(push_log, "PAYLOAD_BYTES_PER_TASK", 2 * len(body))
    pushes = [
        {
            "push_id": push_id,
            "ts": support.ts_at(0),
            "url": f"http://gw/metrics/job/{push_id}",
        }
        | {"payload": body if push_id else "a 1\n", "http_status": 202}
        for push_id in range(24)
    ]
    conflicts = QUERIES["family_conflicts"](
        spark, write_tables(tmp_path, push_log=pushes)
    )
    support.assert_rows_equal(conflicts, "group_count deviating_groups", [(24, 1)])
    assert widest_stage() == 12


def test_held_samples_match_reference_with_small_partitions(
    spark, awkward_dir, monkeypatch, widest_stage
):
    (payload_size,) = (
        read_table(spark, awkward_dir, "push_log")
        .selectExpr("sum(len(payload))")
        .first()
    )
    monkeypatch.setattr(push_log, "PAYLOAD_BYTES_PER_TASK", payload_size // 12)
    assert_frames_equal(
        QUERIES["held_samples"](spark, awkward_dir),
        run_reference_query(awkward_dir, "held_samples"),
    )
    assert widest_stage() >= 12


def test_readings_scan_uses_small_splits_without_changing_session_conf(
    spark, steady_dir, monkeypatch
):
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        expected_partitions = read_table(
            spark, steady_dir, "readings"
        ).rdd.getNumPartitions()
    monkeypatch.setattr(splits, "SPLIT_BYTES", 1024)
    original_conf = spark.conf.getAll
    readings = read_table(spark, steady_dir, "readings")
    assert (
        readings.rdd.getNumPartitions() == expected_partitions > 4
        and readings.count() == 900
    )
    assert readings.sparkSession is spark and spark.conf.getAll == original_conf


def test_deduplication_parallelism_scales_with_reading_count(
    spark, steady_dir, monkeypatch
):
    monkeypatch.setattr(registry, "READINGS_PER_TASK", 100)
    assert QUERIES["collect_registry"](spark, steady_dir).rdd.getNumPartitions() == 9


def test_report_requests_shuffles_readings_once(spark, steady_dir, capsys):
    report_requests(*read_tables(spark, steady_dir, "readings", "reporters")).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_render_exposition_shuffles_readings_once(
    spark, steady_dir, monkeypatch, capsys
):
    materialized_dfs = capture_input_frames(monkeypatch, sink, "stored")
    support.assert_rows_equal(
        sink.render_exposition(spark, steady_dir), "families", [(3,)] * 300
    )
    materialized_dfs[0].explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_series_cardinality_keeps_each_series_in_one_partition(
    unmerged, steady_dir, monkeypatch
):
    input_dfs = capture_input_frames(monkeypatch, export_audits, "to_samples")
    counts = QUERIES["series_cardinality"](unmerged, steady_dir)
    assert_frames_equal(counts, run_reference_query(steady_dir, "series_cardinality"))
    assert max_tasks_per_series(input_dfs[0]) == 1


def test_partition_count_depends_only_on_exported_metric_kind(
    spark, steady_dir, monkeypatch
):
    monkeypatch.setattr(registry, "READINGS_PER_TASK", 100)
    counters = [
        support.make_reading(second, "n", metric_count=1) for second in range(300)
    ]
    gauges = QUERIES["export_gauges"](
        spark, write_tables(steady_dir, readings=counters)
    )
    assert gauges.rdd.getNumPartitions() == 9 and gauges.count() == 900


def test_rendering_parallelism_scales_with_reading_count(
    spark, steady_dir, monkeypatch
):
    monkeypatch.setattr(registry, "READINGS_PER_TASK", 100)
    requests = QUERIES["push_requests"](spark, steady_dir)
    assert requests.rdd.getNumPartitions() == 9 and requests.count() == 300
