"""Test that rerunning jobs on appended or updated input causes no data loss or duplicates."""

import json
from itertools import groupby

import pytest

from fleetmetrics.functions.names import ALL_PREFIXES
from fleetmetrics.jobs.downsample import downsample_merge
from fleetmetrics.jobs.gateway_scrapes import gateway_scrape_job
from fleetmetrics.jobs.incremental_push import incremental_push_job
from fleetmetrics.jobs.progress_history import progress_history_merge
from fleetmetrics.jobs.pushes import listener_push_job, push_metrics, sink_report_job
from fleetmetrics.operators.transports import HttpTransport
from tests.awkward_fleet import EdgeCaseFleet
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    assert_frames_equal,
    ts_at,
    make_event,
    make_gauge,
    read_transactional_table,
    make_recording_gateway,
    make_reporter,
    run_reference_query,
    crash_before_commit,
    write_tables,
)

GATEWAY_URL = "http://gw:9091/"
FLEET_TABLES = {"reporters": [make_reporter(1)], "gateway_outages": []}


@pytest.fixture
def gateway(tmp_path):
    """Return an HTTP transport with a fake connection and a function listing its request bodies."""
    connect, get_posts = make_recording_gateway(
        tmp_path / "posts", time_out=["\na 2.0\n"]
    )
    return HttpTransport(connect=connect), lambda: [body for _, body in get_posts()]


def make_progress_line(seq, num_rows):
    fields = {"id": "q", "runId": "r", "timestamp": f"2025-03-10T23:50:0{seq}Z"}
    return {
        "reporter_id": 1,
        "seq": seq,
        "line_text": json.dumps(fields | {"numInputRows": num_rows}),
    }


def test_rerun_pushes_only_new_reports(spark, tmp_path, gateway):
    transport, get_bodies = gateway
    input_dir = write_tables(
        tmp_path / "in",
        readings=[make_gauge(n, "a", n) for n in range(5)],
        **FLEET_TABLES,
    )
    push_metrics(spark, input_dir, str(tmp_path), transport)
    write_tables(input_dir, readings=[make_gauge(700, "a", 5)])
    for _ in range(2):
        outcomes_df = push_metrics(spark, input_dir, str(tmp_path), transport)
        assert [body.split()[-1] for body in get_bodies()] == [
            f"{n}.0" for n in range(6)
        ]
    expected = [(n, "gateway_down" if n == 3 else "delivered") for n in range(1, 7)]
    assert_rows_equal(outcomes_df, "send_order outcome", expected)


def test_counters_accumulate_across_incremental_runs(spark, tmp_path, gateway):
    transport, get_bodies = gateway
    for seq, num_rows in ((1, 10), (2, 5)):
        input_dir = write_tables(
            tmp_path / f"in{seq}",
            progress_lines=[make_progress_line(seq, num_rows)],
            **FLEET_TABLES,
        )
        pushes_df = listener_push_job(spark, input_dir, str(tmp_path), transport)
    assert_rows_equal(
        pushes_df, "seq batches_total input_rows_total", [(1, 1, 10), (2, 2, 15)]
    )
    assert len(get_bodies()) == 2 and "input_rows_total 15.0" in get_bodies()[1]


def test_pushes_for_late_arriving_reporter_are_delivered_once(spark, tmp_path):
    tables = {
        "progress_lines": [make_progress_line(1, 10)],
        "reporters": [],
        "gateway_outages": [],
    }
    input_dir = write_tables(tmp_path / "in", **tables)
    output_dir = str(tmp_path / "out")
    assert_rows_equal(
        listener_push_job(spark, input_dir, output_dir),
        "url delivered",
        [(None, False)],
    )
    history_df = progress_history_merge(spark, input_dir, output_dir, ["lines"])
    assert_rows_equal(history_df, "app_id", [(None,)])

    write_tables(input_dir, reporters=[make_reporter(1)])
    with crash_before_commit("outcomes"), pytest.raises(SimulatedCrash):
        listener_push_job(spark, input_dir, output_dir)
    pushes_df = listener_push_job(spark, input_dir, output_dir)
    assert [(push.delivered, push.url[:15]) for push in pushes_df.collect()] == [
        (True, GATEWAY_URL)
    ]
    assert (
        read_transactional_table(spark, f"{output_dir}/to=folder/gateway").count() == 1
    )
    assert_rows_equal(
        progress_history_merge(spark, input_dir, output_dir, ["lines"]),
        "app_id",
        [("app",)],
    )


def test_changing_prefixes_resends_samples_before_marking_delivered(
    spark, tmp_path, gateway
):
    transport, get_bodies = gateway
    dump_json = json.dumps({"gauges": {"app-1.3.x": {"value": 1}}})
    dumps = [{"reporter_id": 1, "ts": ts_at(0), "seq": 0, "dump_json": dump_json}]
    input_dir = write_tables(
        tmp_path / "in", registry_dumps=dumps, jvm_samples=[], **FLEET_TABLES
    )
    sink_report_job(spark, input_dir, str(tmp_path), transport)
    samples_df = sink_report_job(
        spark, input_dir, str(tmp_path), transport, ALL_PREFIXES
    )
    assert_rows_equal(
        samples_df.filter("url LIKE '%/executor/3'"),
        "sample_name delivered",
        [("x", True)],
    )
    assert samples_df.count() == 1
    assert [body.splitlines()[-1] for body in get_bodies()] == [
        "app_1_3_x 1.0",
        "x 1.0",
    ]


def test_default_gateway_is_used_only_as_fallback(spark, tmp_path):
    readings = [make_gauge(0, "a", 1, reporter_id=n) for n in (1, 2)]
    input_dir = write_tables(tmp_path, readings=readings, **FLEET_TABLES)
    pushes_df = push_metrics(spark, input_dir, default_gateway="spare")
    hosts_df = pushes_df.selectExpr("*", "parse_url(url, 'HOST') AS host")
    assert_rows_equal(
        hosts_df.filter("outcome = 'delivered'"),
        "reporter_id host",
        [(1, "gw"), (2, "spare")],
    )


def test_hourly_incremental_runs_match_full_run(spark, tmp_path):
    def get_arrival_hour(row):
        return row["received_at"].timestamp() // 3600

    tables = EdgeCaseFleet(seed=4).tables()
    fleet_tables = {name: tables[name] for name in FLEET_TABLES}
    for hour, rows in groupby(
        sorted(tables["progress"], key=get_arrival_hour), get_arrival_hour
    ):
        input_dir = write_tables(
            tmp_path / str(hour), progress=list(rows), **fleet_tables
        )
        with crash_before_commit("pushes"), pytest.raises(SimulatedCrash):
            incremental_push_job(spark, input_dir, str(tmp_path))
        pushes_df = incremental_push_job(spark, input_dir, str(tmp_path))
    assert_frames_equal(
        pushes_df,
        run_reference_query(
            write_tables(tmp_path / "all", **tables), "incremental_push_job"
        ),
    )
    received_df = spark.read.parquet(f"{tmp_path}/to=folder/gateway")
    assert received_df.count() == pushes_df.filter("delivered").count()


def test_reprocessing_an_hour_sends_only_new_events(spark, tmp_path, gateway):
    transport, get_bodies = gateway
    input_dir = write_tables(
        tmp_path / "in", progress=[make_event(20, rows=5)], **FLEET_TABLES
    )
    incremental_push_job(spark, input_dir, str(tmp_path), transport)
    write_tables(input_dir, progress=[make_event(10, rows=9), make_event(20, rows=5)])
    for _ in range(2):
        pushes_df = incremental_push_job(spark, input_dir, str(tmp_path), transport)
    columns = "seq batches_total input_rows_total num_input_rows_for_job"
    assert_rows_equal(
        pushes_df, columns, [(20, 1, 5, 5), (10, 2, 14, 5), (20, 3, 19, 5)]
    )
    assert len(get_bodies()) == 3


def test_incremental_downsampling_matches_full_run(spark, tmp_path):
    def make_received_gauge(second, arrival_hour):
        return make_gauge(second, "a", second, received_at=ts_at(3600 * arrival_hour))

    input_dir = write_tables(
        tmp_path / "in",
        readings=[
            make_received_gauge(1, arrival_hour=0),
            make_received_gauge(2, arrival_hour=2),
        ],
    )
    downsample_merge(spark, input_dir, str(tmp_path))
    new_readings = [
        make_received_gauge(3, arrival_hour=1),
        make_received_gauge(6, arrival_hour=2),
        make_received_gauge(2, arrival_hour=2),
    ]
    write_tables(input_dir, readings=new_readings)
    rerun_df = downsample_merge(spark, input_dir, str(tmp_path))
    assert_rows_equal(rerun_df, "samples mean_value latest_value", [(4, 3, 6)])
    assert_frames_equal(rerun_df, downsample_merge(spark, input_dir))


def test_late_push_shortens_previous_validity_interval(spark, tmp_path):
    pushes = [
        {
            "push_id": push_id,
            "ts": ts_at(seconds),
            "payload": f"a {push_id}\n",
            "http_status": status,
        }
        | {"url": "http://gw/metrics/job/j"}
        for push_id, seconds, status in [
            (1, 0, 202),
            (2, 30, 202),
            (3, 16, 202),
            (4, 60, 500),
        ]
    ]
    input_dir = write_tables(tmp_path / "in", push_log=pushes)
    with crash_before_commit("history", after=2), pytest.raises(SimulatedCrash):
        gateway_scrape_job(spark, input_dir, str(tmp_path))
    expected = [(1, ts_at(16), 2), (3, ts_at(30), 0), (2, None, 3)]
    history_df = gateway_scrape_job(spark, input_dir, str(tmp_path))
    assert_rows_equal(history_df, "push_id replaced_ts scrapes", expected)
    per_second_df = gateway_scrape_job(
        spark, input_dir, str(tmp_path), interval_seconds=1
    )
    assert_rows_equal(per_second_df, "push_id scrapes", [(1, 16), (3, 14), (2, 31)])
    assert_rows_equal(
        read_transactional_table(spark, tmp_path / "set_aside"), "push_id", [(4,)]
    )
