"""Scheduled job that incrementally pushes metrics from a directory of progress events."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmetrics.functions.times import HOUR, period_start
from fleetmetrics.jobs.pushes import get_push_log_dir
from fleetmetrics.operators.delivery import mark_outages, send
from fleetmetrics.operators.exposition import listener_body
from fleetmetrics.operators.grouping import first_per_key, descending_order
from fleetmetrics.operators.labels import with_address
from fleetmetrics.operators.progress import (
    LISTENER_KEY,
    METRIC_COLUMNS,
    METRIC_INPUTS,
    progress_events,
    with_running_aggregates,
    metrics_from_aggregates,
)
from fleetmetrics.operators.registry import REPORT_KEY
from fleetmetrics.operators.transports import DELIVERED, FolderTransport, Transport
from fleetmetrics.sources.tables import read_tables
from fleetmetrics.storage.folders import qualify_path
from fleetmetrics.storage.kept_table import TransactionalTable, partition_by_hour
from fleetmetrics.storage.loads import arrived_in_hours, changed_hours, next_load_name

_SORT_COLUMNS = ("ts", "seq", "reporter_id", "batches_total")
_EVENT_KEY = ("reporter_id", "seq")


def _get_unpushed_events(events: DataFrame, pushed: DataFrame) -> DataFrame:
    """Return the events not yet pushed, with one row per unpushed copy of a duplicate event."""
    unpushed_keys = events.select(*_EVENT_KEY).exceptAll(pushed.select(*_EVENT_KEY))
    return unpushed_keys.join(events.distinct(), list(_EVENT_KEY))


def _update_running_totals(
    totals: TransactionalTable, pushes: TransactionalTable
) -> DataFrame | None:
    """Upsert each listener's ``tally`` from the last load of pushes, if any, and return all totals."""
    if not pushes.loads:
        return None
    keep_latest = partial(
        first_per_key, keys=LISTENER_KEY, order=descending_order("tally.batches_total")
    )
    updates = pushes.read(pushes.last_written).select(*LISTENER_KEY, "tally")
    totals.merge(updates, keep_latest, totals.partitions, pushes.loads[-1])
    return totals.read()


def incremental_push_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    transport: Transport | None = None,
    default_gateway: str | None = None,
) -> DataFrame:
    """Push the progress events that no earlier run has pushed, one arrival hour at a time.

    The ``pushes`` table logs every push as sent and ``tallies`` stores each listener's running
    totals, so input files can be removed once pushed. A late-arriving event increments counters
    but never overwrites a newer gauge value. Outages are checked at the event's arrival time. The
    default transport writes to the ``gateway`` directory. Returns the full push log.
    """
    log_dir = get_push_log_dir(spark, output_dir, transport)
    transport = transport or FolderTransport(qualify_path(spark, f"{log_dir}/gateway"))
    progress, reporters, outages = read_tables(
        spark, input_dir, "progress", "reporters", "gateway_outages"
    )
    events = progress_events(progress).select(
        *LISTENER_KEY, *METRIC_INPUTS, "received_at"
    )
    pushes = TransactionalTable(
        spark, f"{log_dir}/pushes", partition_by_hour("received_at")
    )
    totals = TransactionalTable(spark, f"{log_dir}/tallies")

    def push_events(new_events: DataFrame, load_name: str) -> None:
        aggregated = with_running_aggregates(
            new_events, _update_running_totals(totals, pushes)
        )
        passthrough_columns = (*LISTENER_KEY, "event", "tally")
        metrics = aggregated.withColumn("event", F.struct("ts", "seq", "received_at"))
        metrics = metrics_from_aggregates(
            metrics.select(*passthrough_columns, "tally.*"),
            reporters,
            passthrough_columns,
        )
        requests = metrics.select(*LISTENER_KEY, "event.*", "tally", *METRIC_COLUMNS)
        addressed = with_address(requests, reporters, default_gateway)
        with_outages = mark_outages(addressed, outages, at="received_at")
        pushes.append(
            send(
                with_outages,
                _SORT_COLUMNS,
                transport,
                next_load_name(pushes),
                listener_body(),
            ),
            load_name,
        )

    for hour, load_name in changed_hours(events, _EVENT_KEY, pushes.loads).items():
        pending_events = events.filter(arrived_in_hours([hour]))
        if str(hour) in pushes.partitions:
            pending_events = _get_unpushed_events(
                pending_events, pushes.read([str(hour)])
            )
        push_events(pending_events, load_name)
    if not pushes.loads:
        push_events(events, "empty")

    load_hour = period_start("received_at", HOUR).alias("load_hour")
    delivered = (F.col("outcome") == DELIVERED).alias("delivered")
    return pushes.read().select(
        *REPORT_KEY, load_hour, "url", delivered, *METRIC_COLUMNS
    )
