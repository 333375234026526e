"""Maintains the history of gateway state to show which pushed values were scraped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmetrics.functions.addresses import GROUPING_KEY
from fleetmetrics.functions.times import MICROS_PER_SECOND
from fleetmetrics.jobs.gateway_merge import split_push_log, quarantine_rejected_pushes
from fleetmetrics.operators.timelines import Timeline, with_previous
from fleetmetrics.sources.push_log import accepted_samples
from fleetmetrics.sources.tables import read_table
from fleetmetrics.storage.kept_table import TransactionalTable, partition_by_date
from fleetmetrics.storage.loads import write_concurrently
from fleetmetrics.storage.scratch import materialize, scratch_folder

_FAMILY_KEY = (*GROUPING_KEY, "family")
_SAMPLE_COLUMNS = (
    "metric_type",
    "help_text",
    "sample_name",
    "label_text",
    "sample_value",
)


def _with_replaced_ts(versions: DataFrame) -> DataFrame:
    """Deduplicate each metric family's versions and set ``replaced_ts`` to the next push time."""
    reverse_timeline = Timeline(_FAMILY_KEY, ["ts", "push_id"], backwards=True)
    with_next_ts = with_previous(
        versions.drop("replaced_ts").distinct(), reverse_timeline, "ts"
    )
    return with_next_ts.withColumn("replaced_ts", F.col("previous.ts")).drop("previous")


def merge_push_history(pushes: DataFrame, output_dir: str, load_name: str) -> DataFrame:
    """Merge one load into ``history`` and return the table, with one row per push and family.

    A late-arriving push is inserted by timestamp and shortens the previous version's validity
    period. Only date partitions with pushes from the load's groups are rewritten. Rejected pushes
    are quarantined in ``set_aside``.
    """
    history = TransactionalTable(
        pushes.sparkSession, f"{output_dir}/history", partition_by_date("ts")
    )

    def merge_versions() -> None:
        if load_name in history.loads:
            return
        versions = materialize(
            accepted_samples(pushes)
            .groupBy(*_FAMILY_KEY, "push_id", "ts")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("line_no", *_SAMPLE_COLUMNS))
                ).alias("lines")
            )
            .withColumn("replaced_ts", F.lit(None).cast("timestamp"))
        )
        affected_partitions = history.partitions_holding(versions.select(*GROUPING_KEY))
        history.merge(versions, _with_replaced_ts, affected_partitions, load_name)

    write_concurrently(
        pushes.sparkSession,
        merge_versions,
        lambda: quarantine_rejected_pushes(pushes, output_dir, load_name),
    )
    return history.read()


def _count_scrapes(last_push_micros: int, interval_seconds: int) -> Column:
    """Count the multiples of the interval in a version's validity period, up to the last push."""
    interval_micros = interval_seconds * MICROS_PER_SECOND

    def count_scrapes_before(micros: Column) -> Column:
        return F.call_function(
            "div",
            micros + F.pmod(-micros, F.lit(interval_micros)),
            F.lit(interval_micros),
        )

    end_micros = F.coalesce(F.unix_micros("replaced_ts"), F.lit(last_push_micros + 1))
    return count_scrapes_before(end_micros) - count_scrapes_before(F.unix_micros("ts"))


def gateway_scrape_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    loads: int = 3,
    interval_seconds: int = 15,
) -> DataFrame:
    """Merge the push log and return every sample line with its ``replaced_ts`` and ``scrapes``.

    A sample with zero scrapes was overwritten before it could be scraped. A restart skips loads
    that are already merged, and the stored history can be reused with any scrape interval.
    """
    output_dir = output_dir or scratch_folder(spark, "gateway-scrapes")
    for load_name, pushes in split_push_log(spark, input_dir, loads).items():
        history = merge_push_history(pushes, output_dir, load_name)
    push_log = read_table(spark, input_dir, "push_log")
    (last_push_micros,) = push_log.agg(F.unix_micros(F.max("ts"))).first()
    return (
        history.withColumn(
            "scrapes", _count_scrapes(last_push_micros or 0, interval_seconds)
        )
        .select("*", F.inline("lines"))
        .select(
            *_FAMILY_KEY,
            *_SAMPLE_COLUMNS,
            "push_id",
            "ts",
            "line_no",
            "replaced_ts",
            "scrapes",
        )
    )
