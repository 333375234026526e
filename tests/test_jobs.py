"""Tests for batch job outputs, idempotency and crash recovery."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetmetrics.functions.names import ALL_PREFIXES
from fleetmetrics.jobs.backfill import event_log_backfill_job
from fleetmetrics.jobs.downsample import downsample_merge
from fleetmetrics.jobs.fleet_export import fleet_export_job
from fleetmetrics.jobs.gateway_merge import gateway_merge_job, merge_pushes
from fleetmetrics.jobs.progress_history import ORIGINS, progress_history_merge
from fleetmetrics.jobs.pushes import listener_push_job, push_metrics, sink_report_job
from fleetmetrics.operators.reports import PUSHED_SAMPLE_COLUMNS
from fleetmetrics.operators.transports import FolderTransport
from fleetmetrics.sources.push_log import parse_pushed_samples
from fleetmetrics.sources.tables import SchemaMismatch
from fleetmetrics.storage.kept_table import TransactionalTable
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    assert_frames_equal,
    ts_at,
    make_df,
    make_gauge,
    read_transactional_table,
    collect_records,
    make_reporter,
    run_reference_query,
    crash_before_commit,
    write_tables,
)


def list_files(folder):
    return sorted(folder.rglob("*"))


def test_listener_pushes_are_written_in_event_order(spark, awkward_dir, tmp_path):
    pushes = collect_records(listener_push_job(spark, awkward_dir, str(tmp_path)))
    (load_dir,) = tmp_path.iterdir()
    gateway_df = read_transactional_table(spark, load_dir / "gateway").orderBy(
        "_metadata.file_name", "_metadata.row_index"
    )
    received = [
        (row["reporter_id"], row["batches_total"])
        for row in collect_records(gateway_df)
    ]
    delivered = [
        (row["reporter_id"], row["batches_total"]) for row in pushes if row["delivered"]
    ]
    assert 0 < len(delivered) < len(pushes)
    assert sorted(received, key=lambda push: push[0]) == sorted(delivered)

    lines = collect_records(run_reference_query(awkward_dir, "scan_progress_lines"))
    invalid = [
        (line["reporter_id"], line["seq"]) for line in lines if not line["valid"]
    ]
    assert_rows_equal(
        read_transactional_table(spark, load_dir / "quarantine").filter("reason != ''"),
        "reporter_id seq",
        invalid,
    )


def test_dry_run_does_not_mark_pushes_as_sent(spark, awkward_dir, tmp_path):
    output_dir = tmp_path / "out"
    dry_run_df = listener_push_job(spark, awkward_dir, str(output_dir))
    (load_dir,) = output_dir.iterdir()
    transport = FolderTransport(str(tmp_path / "sent"))
    assert_frames_equal(
        listener_push_job(spark, awkward_dir, str(output_dir), transport), dry_run_df
    )
    sent = spark.read.parquet(transport.folder).select("url", "body")
    assert_frames_equal(
        sent,
        read_transactional_table(spark, load_dir / "gateway").select("url", "body"),
    )


def test_sink_push_payloads_match_delivered_samples(spark, awkward_dir, tmp_path):
    samples = sink_report_job(spark, awkward_dir, str(tmp_path))
    (load_dir,) = tmp_path.iterdir()
    push_keys = ["url", "reporter_id", "seq", "push_kind"]
    received = read_transactional_table(spark, load_dir / "gateway").select(
        *push_keys,
        F.struct(*push_keys).alias("push_id"),
        F.col("body").alias("payload"),
    )
    columns = [*push_keys, *PUSHED_SAMPLE_COLUMNS]
    assert_frames_equal(
        parse_pushed_samples(received).select(columns),
        samples.filter("delivered").select(columns),
    )
    reasons = {
        row["reason"]
        for row in collect_records(
            read_transactional_table(spark, load_dir / "quarantine")
        )
    }
    assert {
        "blank",
        "not_a_json_object",
        "bad_name",
        "null_gauge",
        "non_numeric_gauge",
    } <= reasons


def test_gateway_output_matches_delivered_reports(spark, awkward_dir, tmp_path):
    output_dir = tmp_path / "out put"
    outcomes = push_metrics(spark, awkward_dir, str(output_dir))
    (load_dir,) = output_dir.iterdir()
    received = spark.read.parquet(str(load_dir / "gateway")).select("url", "send_order")
    assert_frames_equal(
        received, outcomes.filter("outcome = 'delivered'").select("url", "send_order")
    )


def test_all_prefixes_strips_additional_app_id_formats(spark, tmp_path):
    readings = [make_gauge(0, "app-1.3.jvm.heap.used", 5)]
    tables = {
        "readings": readings,
        "reporters": [make_reporter(1)],
        "gateway_outages": [],
    }
    transport = FolderTransport(str(tmp_path / "gateway"))
    push_metrics(spark, write_tables(tmp_path, **tables), None, transport, ALL_PREFIXES)
    (push,) = collect_records(spark.read.parquet(transport.folder))
    assert push["url"].endswith("/executor/3")
    assert push["body"].endswith("\njvm_heap_used 5.0\n")


def test_export_is_idempotent(spark, awkward_dir, tmp_path):
    exported = fleet_export_job(spark, awkward_dir, str(tmp_path))
    files = list_files(tmp_path)
    assert_frames_equal(fleet_export_job(spark, awkward_dir, str(tmp_path)), exported)
    assert list_files(tmp_path) == files

    bodies = read_transactional_table(spark, tmp_path / "bodies").selectExpr(
        "*", "url AS push_id", "body AS payload"
    )
    expected = exported.drop("quantile", "reporter_id", "ts")
    assert_frames_equal(parse_pushed_samples(bodies).select(expected.columns), expected)


def test_export_raises_on_schema_mismatch(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "progress.parquet"))
    with pytest.raises(SchemaMismatch):
        fleet_export_job(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_newer_push_replaces_entire_metric_families(spark, tmp_path):
    def merge_push(load_id, push_id, seconds, payload, status=200):
        push = {
            "push_id": push_id,
            "ts": ts_at(seconds),
            "payload": payload,
            "http_status": status,
        }
        pushes = make_df(
            spark, "push_log", [{**push, "url": "http://gw/metrics/job/j"}]
        )
        return merge_pushes(pushes, str(tmp_path), load_id)

    merge_push("first", 1, 0, 'a{n="1"} 1\na{n="2"} 1\nb 2\n')
    merge_push("next-day", 2, 1000, 'a{n="1"} 3\n')
    merge_push("copy", 2, 1000, 'a{n="1"} 3\n')
    merge_push("late", 3, 500, 'a{n="3"} 4\n')
    gateway_state = merge_push("refused", 4, 2000, "b 5\n", status=400)
    assert_rows_equal(
        gateway_state,
        "family label_text sample_value",
        [("a", 'n="1"', 3), ("b", "", 2)],
    )
    assert_rows_equal(
        read_transactional_table(spark, tmp_path / "set_aside"),
        "push_id reason",
        [(4, "refused")],
    )


def test_gateway_merge_resumes_after_crash(spark, awkward_dir, tmp_path):
    with crash_before_commit("held", after=1), pytest.raises(SimulatedCrash):
        gateway_merge_job(spark, awkward_dir, str(tmp_path))
    assert not read_transactional_table(spark, tmp_path / "held").isEmpty()
    gateway_state = gateway_merge_job(spark, awkward_dir, str(tmp_path))
    assert_frames_equal(gateway_state, run_reference_query(awkward_dir, "held_samples"))
    targets = collect_records(run_reference_query(awkward_dir, "scan_push_targets"))
    rejected_ids = [(push["push_id"],) for push in targets if not push["accepted"]]
    assert_rows_equal(
        read_transactional_table(spark, tmp_path / "set_aside"), "push_id", rejected_ids
    )


def test_history_is_independent_of_load_order(spark, awkward_dir, tmp_path):
    progress_history_merge(spark, awkward_dir, str(tmp_path), ["event_log"])
    with crash_before_commit("history"), pytest.raises(SimulatedCrash):
        progress_history_merge(spark, awkward_dir, str(tmp_path), ["driver_log"])
    history = progress_history_merge(spark, awkward_dir, str(tmp_path))
    assert_frames_equal(
        history, run_reference_query(awkward_dir, "progress_history_merge")
    )

    origin_counts = Counter(
        row["origin"]
        for row in collect_records(
            read_transactional_table(spark, tmp_path / "quarantine")
        )
    )
    entries = collect_records(
        run_reference_query(awkward_dir, "scan_driver_log_progress")
    )
    assert set(origin_counts) == set(ORIGINS)
    assert origin_counts["driver_log"] == sum(
        entry["line_count"] for entry in entries if not entry["valid"]
    )


def test_backfill_rerun_overwrites_only_affected_application(spark, tmp_path):
    def run_backfill(name, *logs):
        template = '{{"Event": "SparkListenerStageExecutorMetrics", "Executor Metrics": {{"GC": {}}}}}'
        lines = [
            {"app_id": app_id, "line_no": line_no, "line_text": template.format(value)}
            for line_no, (app_id, value) in enumerate(logs)
        ]
        data_dir = write_tables(tmp_path / name, event_log_lines=lines)
        return event_log_backfill_job(spark, data_dir, str(tmp_path / "out"))

    # The value "broken" deliberately produces a malformed JSON line.
    run_backfill(
        "first", ("a", 1), ("a", 2), ("a", "broken"), ("b", 3), ("b", "broken")
    )
    assert_rows_equal(
        run_backfill("second", ("a", 4)), "app_id sample_value", [("a", 4), ("b", 3)]
    )
    assert_rows_equal(
        read_transactional_table(spark, tmp_path / "out" / "quarantine"),
        "app_id line_no",
        [("b", 4)],
    )


def test_late_reading_updates_bucket_exactly_once(spark, tmp_path):
    late_reading = make_gauge(10, "a", 5, received_at=ts_at(5000))
    data_dir = write_tables(
        tmp_path / "in", readings=[make_gauge(20, "a", 1), late_reading, late_reading]
    )
    output_dir = str(tmp_path / "out")
    columns = "bucket_start samples mean_value latest_value"

    assert_rows_equal(
        downsample_merge(spark, data_dir, output_dir, received_before=ts_at(30)),
        columns,
        [],
    )
    closed_hours = downsample_merge(
        spark, data_dir, output_dir, received_before=ts_at(5001)
    )
    assert_rows_equal(closed_hours, columns, [(ts_at(0), 1, 1, 1)])
    with crash_before_commit("rollup"), pytest.raises(SimulatedCrash):
        downsample_merge(spark, data_dir, output_dir)
    for _ in range(2):
        assert_rows_equal(
            downsample_merge(spark, data_dir, output_dir),
            columns,
            [(ts_at(0), 2, 3, 1)],
        )
    assert len(TransactionalTable(spark, f"{output_dir}/rollup").loads) == 3
