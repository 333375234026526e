"""Tests for the command-line interface."""

import json

import pytest

from fleetmetrics.cli import JOBS, QUERIES, STREAM_JOBS, main
from tests.support import (
    assert_rows_equal,
    changes,
    read_transactional_table,
    make_reporter,
    write_tables,
)


def test_list_describes_all_jobs_and_queries(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(JOBS) + len(STREAM_JOBS) + len(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_http_flag_is_rejected_for_non_push_jobs():
    with pytest.raises(SystemExit):
        main(["job", "downsample", "in", "out", "--http"])


def test_log_import_to_push_end_to_end(spark, tmp_path):
    event = {
        "id": "q",
        "runId": "r",
        "timestamp": "2025-03-10T23:50:00Z",
        "numInputRows": 3,
    }
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "7.jsonl").write_text(f"{json.dumps(event)}\n" * 2)
    data_dir = write_tables(
        tmp_path / "tables", reporters=[make_reporter(7)], gateway_outages=[]
    )

    main(["import", "progress_lines", str(tmp_path / "logs"), data_dir], spark)
    main(["query", "scan_progress_lines", data_dir, str(tmp_path / "events")], spark)
    main(["job", "listener_push", data_dir, str(tmp_path / "job")], spark)
    main(["stream", "listener_metrics", data_dir, str(tmp_path / "stream")], spark)

    events = spark.read.parquet(str(tmp_path / "events"))
    assert_rows_equal(events, "reporter_id seq valid", [(7, 1, True), (7, 2, True)])
    (load_dir,) = (tmp_path / "job").iterdir()
    assert_rows_equal(
        read_transactional_table(spark, load_dir / "gateway"),
        "input_rows_total",
        [(3,), (6,)],
    )
    pushes = changes(spark, tmp_path / "stream" / "current_metrics")
    assert_rows_equal(pushes, "reporter_id seq", [(7, 2)])
