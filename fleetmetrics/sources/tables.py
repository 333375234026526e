"""Schemas and readers for the telemetry tables.

An input folder stores each table as ``<name>.parquet``, either a file or a folder of files.
Delivery is at-least-once, so tables can contain exact duplicates, and rows can be late or missing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetmetrics.storage import folders
from fleetmetrics.storage.splits import read_in_small_splits

SCHEMAS = {
    # One row per metrics sink or query listener in a process, with its label settings.
    "reporters": """
        reporter_id bigint, reporter_kind string, app_id string, driver string, cluster_id string,
        instance string, job_id string, gateway string, query_stats boolean, started_at timestamp,
        exit_code int""",
    # One row per metric per sink report. Timer quantiles are in nanoseconds.
    "readings": """
        reporter_id bigint, ts timestamp, seq bigint, raw_name string, kind string,
        value_type string, value_text string, metric_count bigint, p50 double, p75 double,
        p95 double, p98 double, p99 double, p999 double, received_at timestamp""",
    # One row per micro-batch reported by a listener.
    "progress": """
        reporter_id bigint, ts timestamp, seq bigint, query_id string, run_id string,
        query_name string, batch_id bigint, num_input_rows bigint, input_rows_per_second double,
        processed_rows_per_second double, duration_ms map<string, bigint>,
        event_time struct<
            min_ts: timestamp, avg_ts: timestamp, max_ts: timestamp, watermark_ts: timestamp>,
        state_operators array<struct<num_rows_total: bigint, num_rows_updated: bigint>>,
        sources array<struct<
            description: string, start_offset: string, end_offset: string, num_input_rows: bigint>>,
        sink_description string, received_at timestamp""",
    # One row per raw increment or measurement.
    "observations": """
        reporter_id bigint, ts timestamp, seq bigint, raw_name string, kind string,
        amount bigint""",
    # One row per report, with the full metric registry as JSON.
    "registry_dumps": """
        reporter_id bigint, ts timestamp, seq bigint, dump_json string, received_at timestamp""",
    # One row per standard JVM sample per report.
    "jvm_samples": """
        reporter_id bigint, ts timestamp, seq bigint, metric_family string, metric_type string,
        help_text string, sample_name string, label_text string, sample_value double""",
    # One row per line of a listener's JSON file, an event log, or a Spark driver's text log.
    "progress_lines": "reporter_id bigint, seq bigint, line_text string",
    "event_log_lines": "app_id string, line_no bigint, line_text string",
    "driver_log_lines": "reporter_id bigint, line_no bigint, line_text string",
    # One row per logged push request to a gateway.
    "push_log": "push_id bigint, ts timestamp, url string, payload string, http_status int",
    # One row per gateway outage. The end time is exclusive, and null for an ongoing outage.
    "gateway_outages": "outage_id bigint, gateway string, down_from timestamp, down_to timestamp",
    # One row per alert threshold on an exported sample. A null cluster_id matches all clusters.
    "alert_rules": """
        rule_id bigint, sample_name string, quantile string, cluster_id string,
        fires_above boolean, threshold double, for_seconds int""",
    # One row per incident filed by an on-call engineer, for one process or a whole application.
    "incident_tickets": """
        ticket_id bigint, app_id string, reporter_id bigint, from_ts timestamp, to_ts timestamp,
        confirmed boolean""",
}

# These tables repeat long names that compress well, so even small files contain many rows.
_DENSE_TABLES = ("readings", "push_log")


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from an input table or has a different type."""


def table_path(folder: str, table_name: str) -> str:
    """Return the path of a table in an input folder."""
    return f"{folder}/{table_name}.parquet"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table using its declared schema."""
    if table_name in _DENSE_TABLES:
        return read_in_small_splits(
            spark, SCHEMAS[table_name], table_path(folder, table_name)
        )
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(folder, table_name)
    )


def read_tables(spark: SparkSession, folder: str, *table_names: str) -> list[DataFrame]:
    """Read multiple tables and return them in the given order."""
    return [read_table(spark, folder, table_name) for table_name in table_names]


def stream_table(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table's folder as a file stream using its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(table_path(folder, table_name), recursiveFileLookup=True)


def check_schema(spark: SparkSession, folder: str, table_name: str) -> None:
    """Raise `SchemaMismatch` if a declared column is missing or has the wrong type.

    Such a column would otherwise be read as null or cause a failure mid-job.
    """
    dtypes = spark.read.parquet(table_path(folder, table_name)).dtypes
    # Timestamps stored without a time zone are read as UTC.
    actual_types = {
        name: dtype.replace("timestamp_ntz", "timestamp") for name, dtype in dtypes
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()}"
        f" but is {actual_types.get(field.name, 'missing')}"
        for field in StructType.fromDDL(SCHEMAS[table_name])
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatch(f"{table_name}: {'; '.join(mismatches)}")


def fingerprint(spark: SparkSession, folder: str, *table_names: str) -> str:
    """Return a short hash of the tables' file metadata, so a rerun can identify the same load."""
    paths = [table_path(folder, table_name) for table_name in table_names]
    file_metadata = [(path, folders.describe(spark, path)) for path in paths]
    return hashlib.sha256(repr(file_metadata).encode()).hexdigest()[:16]
