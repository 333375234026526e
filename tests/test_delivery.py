"""Tests for push delivery ordering and fault tolerance. No network is used."""

import threading
from contextlib import nullcontext
from http.client import HTTPConnection
from io import BytesIO
from types import SimpleNamespace

import pyarrow as pa

from fleetmetrics.operators.delivery import deliver, mark_outages
from fleetmetrics.operators.transports import (
    CONTENT_TYPE,
    FolderTransport,
    HttpTransport,
    Push,
    send_sorted,
)
from tests.support import assert_rows_equal, ts_at, make_df, make_recording_gateway

REQUEST_SCHEMA = "gateway string, url string, ts timestamp, body string"


def request(seconds, gateway="gw", body="up 1\n"):
    url = gateway and f"http://{gateway}/metrics/job/j"
    return {"gateway": gateway, "url": url, "ts": ts_at(seconds), "body": body}


def fake_connections(log):
    """Return a fake connection class that responds with its hostname as the HTTP status code."""

    class Connection(HTTPConnection):
        def connect(self):
            log.append("opened")
            if self.host == "silent":
                raise TimeoutError
            response = (
                f"HTTP/1.1 {self.host} Status\r\nContent-Length: 3\r\n\r\nwhy".encode()
            )
            self.sock = SimpleNamespace(
                sendall=log.append,
                makefile=lambda mode: BytesIO(response),
                close=lambda: log.append("closed"),
            )

    return Connection


def test_http_transport_posts_text_format_and_reuses_connection():
    log = []
    with HttpTransport(connect=fake_connections(log)).open("load") as send:
        for send_order in (1, 2):
            send(
                Push(
                    "http://202:9091/metrics/job/j/driver/a%20b",
                    "größe 1\n",
                    send_order,
                )
            )
    headers, body = log[1], "größe 1\n".encode()
    assert log == ["opened", headers, body, headers, body, "closed"]
    assert headers.startswith(
        b"POST /metrics/job/j/driver/a%20b HTTP/1.1\r\nHost: 202:9091\r\n"
    )
    assert f"Content-Type: {CONTENT_TYPE}".encode() in headers


def test_timeout_does_not_stop_later_pushes_to_same_gateway(spark, tmp_path):
    bodies = [f"up {number}\n" for number in range(500)]
    connect, read_posts = make_recording_gateway(
        tmp_path / "posts", time_out=bodies[:1]
    )
    requests = make_df(
        spark,
        REQUEST_SCHEMA,
        [request(n, body=body) for n, body in enumerate(bodies)][::-1],
    )
    outcomes = deliver(
        requests, ["ts"], str(tmp_path), transport=HttpTransport(connect=connect)
    )
    assert [body for _, body in read_posts()] == bodies
    failed = outcomes.filter("outcome != 'delivered'")
    assert_rows_equal(failed, "send_order outcome", [(1, "gateway_down")])


def test_unresponsive_url_does_not_block_other_urls():
    other_url_sent = threading.Event()

    def send(push):
        if push.url == "b":
            other_url_sent.set()
        elif not other_url_sent.wait(timeout=30):
            raise TimeoutError

    transport = SimpleNamespace(open=lambda load: nullcontext(send), threads=2)
    rows = [
        {"url": url, "body": "", "in_outage": False, "sent_before": 0} for url in "aab"
    ]
    (outcomes,) = send_sorted(transport, "load", [pa.RecordBatch.from_pylist(rows)])
    assert outcomes["outcome"].to_pylist() == ["delivered"] * 3
    assert outcomes["send_order"].to_pylist() == [1, 2, 1]


def test_delivery_records_failures_and_continues(spark, tmp_path):
    outcome_by_gateway = {
        "silent": "gateway_down",
        "503": "gateway_down",
        "400": "rejected",
        None: "no_gateway",
        "200": "delivered",
    }
    requests = make_df(
        spark,
        REQUEST_SCHEMA,
        [request(s, gateway) for s in (20, 10) for gateway in outcome_by_gateway],
    )
    transport = HttpTransport(connect=fake_connections([]))
    outcomes = deliver(requests, ["ts"], str(tmp_path), transport=transport)
    expected = [
        (gateway, ts_at(10 * send_order), gateway and send_order, outcome)
        for send_order in (1, 2)
        for gateway, outcome in outcome_by_gateway.items()
    ]
    assert_rows_equal(outcomes, "gateway ts send_order outcome", expected)
    assert outcomes.filter("error LIKE '%503 why%'").count() == 2


def test_outage_intervals_are_half_open_and_per_gateway(spark):
    outages = [
        {"gateway": "gw", "down_from": ts_at(10), "down_to": ts_at(30)},
        {"gateway": "gw", "down_from": ts_at(10), "down_to": ts_at(20)},
        {"gateway": "other", "down_from": ts_at(0), "down_to": None},
    ]
    cases = [("gw", 9, False), ("gw", 10, True), ("gw", 30, False), ("other", 99, True)]
    requests = [request(seconds, gateway) for gateway, seconds, _ in cases]
    result = mark_outages(
        make_df(spark, REQUEST_SCHEMA, requests),
        make_df(spark, "gateway_outages", outages),
    )
    expected = [
        (gateway, ts_at(seconds), in_outage) for gateway, seconds, in_outage in cases
    ]
    assert_rows_equal(result, "gateway ts in_outage", expected)


def test_delivery_is_idempotent_across_actions_and_reruns(spark, tmp_path):
    requests = make_df(spark, REQUEST_SCHEMA, [request(0)])
    for folder in ("first", "second"):
        transport = FolderTransport(str(tmp_path / folder))
        outcomes = deliver(requests, ["ts"], str(tmp_path), transport=transport)
    mtimes_before = {
        file: file.stat().st_mtime_ns for file in (tmp_path / "first").rglob("*")
    }
    assert outcomes.count() == 1
    assert {
        file: file.stat().st_mtime_ns for file in (tmp_path / "first").rglob("*")
    } == mtimes_before
    assert not (tmp_path / "second").exists()


def test_retry_after_lost_outcomes_writes_no_duplicates(spark, tmp_path):
    requests = make_df(
        spark, REQUEST_SCHEMA, [request(20, body="b"), request(10, body="a")]
    )
    gateway_dir = str(tmp_path / "a gateway")
    transport = FolderTransport(gateway_dir)
    for attempt in ("lost", "repeated"):
        deliver(requests, ["ts"], str(tmp_path / attempt), transport=transport)
    assert_rows_equal(
        spark.read.parquet(gateway_dir), "send_order body", [(1, "a"), (2, "b")]
    )
