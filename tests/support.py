"""Test helpers for building small telemetry tables and comparing results."""

import json
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetmetrics.plans.statements import render_statement
from fleetmetrics.sources.tables import SCHEMAS, table_path
from fleetmetrics.storage import folders
from fleetmetrics.storage.kept_table import TransactionalTable

NAN = float("nan")
INF = float("inf")

# Ten minutes before midnight UTC, so that short tests cross hour and date boundaries.
START = datetime(2025, 3, 10, 23, 50, tzinfo=UTC)


def ts_at(seconds):
    """Return the timestamp ``seconds`` after `START`."""
    return START + timedelta(seconds=seconds)


def make_reporter(reporter_id, **columns):
    """Build a ``reporters`` row."""
    defaults = {
        "reporter_kind": "sink",
        "app_id": "app",
        "gateway": "gw:9091",
        "started_at": START,
    }
    return {"reporter_id": reporter_id, **defaults, **columns}


def make_reading(seconds, raw_name, kind="counter", **columns):
    """Build a ``readings`` row, defaulting to reporter 1 and a ``seq`` based on ``seconds``."""
    report = {
        "reporter_id": 1,
        "ts": ts_at(seconds),
        "seq": int(seconds),
        "received_at": ts_at(seconds),
    }
    return {**report, "raw_name": raw_name, "kind": kind, **columns}


def make_gauge(seconds, raw_name, value, value_type="number", **columns):
    """Build a ``readings`` row for a gauge."""
    text = None if value is None else str(value)
    return make_reading(
        seconds, raw_name, "gauge", value_type=value_type, value_text=text, **columns
    )


def make_event(seconds, rows=1, trigger_ms=None, **columns):
    """Build a ``progress`` row, defaulting to reporter 1 and a ``seq`` based on ``seconds``."""
    return {
        "reporter_id": 1,
        "ts": ts_at(seconds),
        "seq": int(seconds),
        "query_id": "query",
        "run_id": "run",
        "batch_id": int(seconds),
        "num_input_rows": rows,
        "input_rows_per_second": 1.0,
        "processed_rows_per_second": 2.0,
        "duration_ms": {"triggerExecution": trigger_ms},
        "received_at": ts_at(seconds),
        **columns,
    }


def make_arrow_table(schema, rows):
    """Build an Arrow table from dicts, given a table name or DDL schema; missing fields are null."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))


def make_df(spark, schema, rows):
    """Build a DataFrame from dicts, given a table name or DDL schema; missing fields are null."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_tables(folder, **tables):
    """Append a Parquet file to each named table under ``folder`` and return the folder path."""
    for name, rows in tables.items():
        table_dir = Path(table_path(str(folder), name))
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
        )
    return str(folder)


def read_transactional_table(spark, path):
    """Read the transactional table at ``path``."""
    return TransactionalTable(spark, str(path)).read()


def changes(spark, path):
    """Read every row that streaming micro-batches wrote to the table at ``path``."""
    return spark.read.parquet(f"{path}/changes")


def make_recording_gateway(path, time_out=()):
    """Return a fake connection class that logs POSTs to a file, and a function to read the log.

    A POST whose body contains any ``time_out`` string is logged and then raises TimeoutError.
    """

    class Connection:
        def __init__(self, host, timeout):
            self.host = host

        def request(self, method, target, body, headers):
            with open(path, "a", encoding="utf-8") as log:
                log.write(
                    json.dumps([f"http://{self.host}{target}", body.decode()]) + "\n"
                )
            if any(text in body.decode() for text in time_out):
                raise TimeoutError

        def getresponse(self):
            return SimpleNamespace(status=202, read=bytes)

        def close(self):
            pass

    path.touch()
    return Connection, lambda: [
        tuple(json.loads(line)) for line in path.read_text().splitlines()
    ]


class SimulatedCrash(Exception):
    """Raised to simulate the job's process being killed."""


def crash_before_commit(table, after=0):
    """Return a context manager that allows ``after`` commits to a table and crashes on the next."""
    original_publish = folders.publish_text
    commit_counter = count()

    def publish_or_crash(spark, folder, *args):
        if folder.endswith(f"/{table}/commits") and next(commit_counter) >= after:
            raise SimulatedCrash
        original_publish(spark, folder, *args)

    return patch.object(folders, "publish_text", publish_or_crash)


@contextmanager
def losing_shuffle_output(spark):
    """Simulate executor loss by invalidating all shuffle output once per Spark job."""
    tracker = spark.sparkContext.statusTracker()
    sc = spark.sparkContext._jsc.sc()
    scheduler = sc.dagScheduler()
    host = sc.env().blockManager().blockManagerId().host()
    stop_event = threading.Event()
    affected_job_ids = set()

    def inject_worker_loss():
        while not stop_event.wait(0.002):
            if new_job_ids := set(tracker.getActiveJobsIds()) - affected_job_ids:
                affected_job_ids.update(new_job_ids)
                scheduler.workerRemoved("worker", host, "lost for the test")

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_worker_loss)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
    assert affected_job_ids


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.sql(
                    f"FROM read_parquet('{files}', can_have_nan = true)"
                ).create_view(name)
        return conn.sql(sql).to_arrow_table()


def run_reference_query(data_dir, name):
    """Run the named query's reference SQL in DuckDB."""
    return run_sql(data_dir, render_statement(name))


def _as_arrow(result):
    return result.toArrow() if isinstance(result, DataFrame) else result


def collect_records(result):
    """Collect a DataFrame or Arrow table as a list of dicts, with timestamps in UTC."""
    return _as_arrow(result).to_pylist()


def _sort_table(table):
    """Sort by non-float columns first, so that floating-point error cannot change the order."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def _values_match(actual, expected):
    """Return a mask of rows where both values are null, both NaN, or equal within tolerance."""
    if pa.types.is_floating(actual.type):
        is_close = np.isclose(
            actual.to_numpy(), expected.to_numpy(), 1e-9, 1e-12, equal_nan=True
        )
        return is_close & pc.equal(actual.is_null(), expected.is_null()).to_numpy()
    both_null = pc.and_(actual.is_null(), expected.is_null())
    return pc.coalesce(pc.equal(actual, expected), both_null).to_numpy()


def assert_frames_equal(result, expected):
    """Assert two DataFrames or Arrow tables have the same columns and rows, ignoring row order."""
    actual_table, expected_table = _as_arrow(result), _as_arrow(expected)
    assert actual_table.column_names == expected_table.column_names
    nullable_schema = pa.schema(
        [field.with_nullable(True) for field in actual_table.schema]
    )
    actual_table, expected_table = _sort_table(actual_table), _sort_table(
        expected_table.cast(nullable_schema)
    )
    num_rows = min(len(actual_table), len(expected_table))
    for name in actual_table.column_names if num_rows else []:
        for index in np.flatnonzero(
            ~_values_match(
                actual_table[name][:num_rows], expected_table[name][:num_rows]
            )
        ):
            actual_row, expected_row = (
                table.slice(index, 1).to_pylist()
                for table in (actual_table, expected_table)
            )
            raise AssertionError(
                f"{name} differs:\n found {actual_row}\nwanted {expected_row}"
            )
    assert len(actual_table) == len(expected_table)


def assert_rows_equal(result, columns, expected):
    """Assert the space-separated ``columns`` contain exactly the expected tuples, in any order."""
    actual = _as_arrow(result).select(columns.split())
    rows = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
    assert_frames_equal(actual, pa.Table.from_pylist(rows, actual.schema))
