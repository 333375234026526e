"""Run queries, batch jobs and streaming jobs on a directory of telemetry tables."""

from __future__ import annotations

import argparse
import inspect
import time
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from fleetmetrics.jobs.backfill import event_log_backfill_job
from fleetmetrics.jobs.downsample import downsample_merge
from fleetmetrics.jobs.fleet_export import fleet_export_job
from fleetmetrics.jobs.gateway_merge import gateway_merge_job
from fleetmetrics.jobs.gateway_scrapes import gateway_scrape_job
from fleetmetrics.jobs.incremental_push import incremental_push_job
from fleetmetrics.jobs.progress_history import progress_history_merge
from fleetmetrics.jobs.pushes import listener_push_job, push_metrics, sink_report_job
from fleetmetrics.operators.transports import HttpTransport
from fleetmetrics.plans import (
    audits,
    estimates,
    listener,
    process_insights,
    query_insights,
    replays,
    scans,
    sink,
)
from fleetmetrics.session import cluster_session, local_session
from fleetmetrics.sources.tables import table_path
from fleetmetrics.sources.text_files import READERS
from fleetmetrics.streaming.catalog import STREAM_JOBS

_PLAN_MODULES = (
    scans,
    listener,
    sink,
    query_insights,
    process_insights,
    audits,
    estimates,
    replays,
)

QUERIES = {
    name: query
    for module in _PLAN_MODULES
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__
}
JOBS = {
    "listener_push": listener_push_job,
    "sink_report": sink_report_job,
    "push_metrics": push_metrics,
    "incremental_push": incremental_push_job,
    "fleet_export": fleet_export_job,
    "gateway_merge": gateway_merge_job,
    "gateway_scrape": gateway_scrape_job,
    "event_log_backfill": event_log_backfill_job,
    "progress_history": progress_history_merge,
    "downsample": downsample_merge,
}
_FLAGS = {
    "transport": "--http",
    "default_gateway": "--default-gateway",
    "max_delay": "--max-delay",
}


def _format_catalog() -> str:
    """List each job, stream and query with the first line of its docstring."""
    streams = {name: job.keep for name, job in STREAM_JOBS.items()}
    return "\n".join(
        f"{command:6} {name:29} {inspect.getdoc(function).splitlines()[0].replace('`', '')}"
        for command, functions in (
            ("job", JOBS),
            ("stream", streams),
            ("query", QUERIES),
        )
        for name, function in functions.items()
    )


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    result = QUERIES[arguments.name](spark, arguments.input)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=60)


def _get_options(arguments: argparse.Namespace) -> dict[str, object]:
    """Return the job or stream options that were set on the command line."""
    return {name: value for name in _FLAGS if (value := getattr(arguments, name, None))}


def _job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    options = _get_options(arguments)
    if arguments.name == "downsample":
        options["received_before"] = datetime.now(UTC)
    JOBS[arguments.name](spark, arguments.input, arguments.output, **options)


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = STREAM_JOBS[arguments.name]
    options = _get_options(arguments) | {"files_per_batch": arguments.files_per_batch}
    while True:
        start_time = time.monotonic()
        job.run(spark, arguments.input, arguments.output, **options)
        if arguments.every is None:
            return
        time.sleep(max(start_time + arguments.every - time.monotonic(), 0))


def _import(spark: SparkSession, arguments: argparse.Namespace) -> None:
    lines = READERS[arguments.name](spark, arguments.input)
    lines.write.parquet(table_path(arguments.output, arguments.name))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fleetmetrics", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="describe every job, stream and query")

    query = commands.add_parser(
        "query", help="show a query's first rows, or write all as Parquet"
    )
    job = commands.add_parser("job", help="run a batch job")
    stream = commands.add_parser("stream", help="bring a stream job up to date")
    import_logs = commands.add_parser(
        "import", help="turn a folder of log files into a table of lines"
    )
    for command, handler, names in (
        (query, _query, QUERIES),
        (job, _job, JOBS),
        (stream, _stream, STREAM_JOBS),
        (import_logs, _import, READERS),
    ):
        command.set_defaults(run=handler)
        command.add_argument(
            "name", choices=names, metavar="name" if command is query else None
        )
        command.add_argument("input", help="the folder to read")
        output_nargs = "?" if command is query else None
        command.add_argument("output", nargs=output_nargs, help="the folder to write")
    http_kwargs = {
        "dest": "transport",
        "action": "store_const",
        "const": HttpTransport(),
    }
    job.add_argument(
        "--http", **http_kwargs, help="push to the gateways, not to a folder"
    )
    for command in (job, stream):
        command.add_argument(
            "--default-gateway", help="HOST:PORT for reporters that have none"
        )
    stream.add_argument(
        "--max-delay", help='forget state and drop rows older than, say, "2 days"'
    )
    stream.add_argument(
        "--every", type=float, metavar="SECONDS", help="keep running at this pace"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="bound the size of a micro-batch"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a SparkSession if none is provided."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        print(_format_catalog())
        return
    for option in _get_options(arguments):
        name = arguments.name
        job = JOBS[name] if arguments.command == "job" else STREAM_JOBS[name].keep
        if option not in inspect.signature(job).parameters:
            parser.error(f"{_FLAGS[option]} does not apply to {arguments.name}")
    if spark is None:
        spark = local_session(arguments.local) if arguments.local else cluster_session()
    arguments.run(spark, arguments)
