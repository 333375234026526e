"""Jobs that build and deliver one push per telemetry event or report.

Each job keeps a push log across runs under ``<output>/to=<transport type>`` and sends only the
pushes missing from it. Reporters without a gateway fall back to ``default_gateway``, if set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmetrics.functions.names import YARN_PREFIXES
from fleetmetrics.operators.delivery import deliver
from fleetmetrics.operators.exposition import (
    listener_body,
    registry_bodies,
    sample_bodies,
)
from fleetmetrics.operators.labels import with_address
from fleetmetrics.operators.progress import (
    METRIC_COLUMNS,
    METRIC_INPUTS,
    running_progress_metrics,
)
from fleetmetrics.operators.registry import (
    REPORT_KEY,
    reported_readings,
    with_rejection_reason,
)
from fleetmetrics.operators.reports import (
    PUSHED_SAMPLE_COLUMNS,
    union_with_push_kind,
    full_report,
    report_requests,
    runtime_samples,
    with_sink_address,
)
from fleetmetrics.operators.transports import DELIVERED, FolderTransport, Transport
from fleetmetrics.sources.progress_json import (
    parse_progress_lines,
    get_malformed_progress_lines,
)
from fleetmetrics.sources.registry_dumps import (
    deduplicate_dumps,
    get_dump_readings,
    parse_dumps,
    get_malformed_dumps,
)
from fleetmetrics.sources.tables import fingerprint, read_tables
from fleetmetrics.storage.folders import qualify_path
from fleetmetrics.storage.kept_table import TransactionalTable, partition_by_date
from fleetmetrics.storage.loads import next_load_name, write_concurrently
from fleetmetrics.storage.scratch import materialize, scratch_folder

_RECORD_KEY = ("reporter_id", "seq")


def get_push_log_dir(
    spark: SparkSession, output_dir: str | None, transport: Transport | None
) -> str:
    """Return a push log directory per transport type, so a dry run never counts as sent."""
    destination = "folder" if transport is None else type(transport).__name__
    return f"{output_dir or scratch_folder(spark, 'pushes')}/to={destination}"


def _is_delivered() -> Column:
    return (F.col("outcome") == DELIVERED).alias("delivered")


def listener_push_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    transport: Transport | None = None,
    default_gateway: str | None = None,
) -> DataFrame:
    """Run the query listener pipeline, pushing the nine running metrics for each valid line.

    Writes the tables ``events``, ``quarantine``, ``outcomes`` and, if no transport is given,
    ``gateway``. Lines removed from the input still count, so counters do not reset. A late-arriving
    line changes subsequent totals, which are pushed again. Returns each push's URL, metrics and
    delivery status.
    """
    lines, reporters, outages = read_tables(
        spark, input_dir, "progress_lines", "reporters", "gateway_outages"
    )
    log_dir = get_push_log_dir(spark, output_dir, transport)
    load_name = fingerprint(spark, input_dir, "progress_lines")
    events = TransactionalTable(spark, f"{log_dir}/events", partition_by_date("ts"))
    quarantine = TransactionalTable(spark, f"{log_dir}/quarantine")

    parsed = materialize(parse_progress_lines(lines))
    valid_events = parsed.filter("valid").select("reporter_id", *METRIC_INPUTS)
    record_keys = parsed.select(*_RECORD_KEY)
    write_concurrently(
        spark,
        lambda: events.replace_keys(record_keys, valid_events, load_name),
        lambda: quarantine.replace_keys(
            record_keys, get_malformed_progress_lines(parsed), load_name
        ),
    )

    metrics = running_progress_metrics(events.read(), reporters)
    requests = with_address(metrics, reporters, default_gateway)
    sort_columns = ("ts", "seq", "reporter_id", "batches_total")
    outcomes = deliver(
        requests,
        sort_columns,
        log_dir,
        transport=transport,
        outages=outages,
        body=listener_body(),
    )
    return outcomes.select(*REPORT_KEY, "url", _is_delivered(), *METRIC_COLUMNS)


def sink_report_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    transport: Transport | None = None,
    prefixes: Sequence[str] = YARN_PREFIXES,
    default_gateway: str | None = None,
) -> DataFrame:
    """Run the metrics sink pipeline, sending a runtime push and then a registry push per report.

    The two pushes are independent. Writes the tables ``quarantine``, ``outcomes`` and, if no
    transport is given, ``gateway``. Returns each pushed sample with its delivery status.
    """
    dumps, jvm_samples, reporters, outages = read_tables(
        spark,
        input_dir,
        "registry_dumps",
        "jvm_samples",
        "reporters",
        "gateway_outages",
    )
    log_dir = get_push_log_dir(spark, output_dir, transport)

    parsed = materialize(parse_dumps(deduplicate_dumps(dumps)))
    readings = get_dump_readings(parsed)
    rejected_readings = with_rejection_reason(readings, prefixes).filter(
        "reason IS NOT NULL"
    )
    invalid_records = get_malformed_dumps(parsed).unionByName(
        rejected_readings, allowMissingColumns=True
    )
    quarantine = TransactionalTable(
        spark, f"{log_dir}/quarantine", partition_by_date("ts")
    )
    quarantine.replace_keys(
        dumps.select(*_RECORD_KEY), invalid_records, next_load_name(quarantine)
    )

    runtime = runtime_samples(jvm_samples)
    reported = reported_readings(readings, prefixes)
    bodies = union_with_push_kind(
        sample_bodies(runtime, REPORT_KEY), registry_bodies(reported)
    )
    requests = with_sink_address(bodies, readings, reporters, prefixes, default_gateway)
    sort_columns = ("ts", "seq", "reporter_id", "push_kind")
    outcomes = deliver(
        requests, sort_columns, log_dir, transport=transport, outages=outages
    )
    return (
        full_report(runtime, reported)
        .join(outcomes, list(sort_columns))
        .select(
            *REPORT_KEY, "push_kind", "url", _is_delivered(), *PUSHED_SAMPLE_COLUMNS
        )
    )


def push_metrics(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    transport: Transport | None = None,
    prefixes: Sequence[str] = YARN_PREFIXES,
    default_gateway: str | None = None,
) -> DataFrame:
    """Send each report of typed readings to its URL through a transport, in timestamp order.

    The default transport writes to the ``gateway`` directory. Returns each report's logged outcome.
    """
    readings, reporters, outages = read_tables(
        spark, input_dir, "readings", "reporters", "gateway_outages"
    )
    log_dir = get_push_log_dir(spark, output_dir, transport)
    transport = transport or FolderTransport(qualify_path(spark, f"{log_dir}/gateway"))

    requests = report_requests(readings, reporters, prefixes, default_gateway)
    sort_columns = ("ts", "seq", "reporter_id")
    outcomes = deliver(
        requests, sort_columns, log_dir, transport=transport, outages=outages
    )
    return outcomes.select(*REPORT_KEY, "url", "send_order", "outcome")
