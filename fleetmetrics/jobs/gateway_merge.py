"""Maintains a table of the current gateway state from the push log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmetrics.functions.addresses import GROUPING_KEY
from fleetmetrics.operators.gateway import latest_state
from fleetmetrics.sources.push_log import (
    accepted_samples,
    distinct_pushes,
    with_targets,
)
from fleetmetrics.sources.tables import fingerprint, read_table
from fleetmetrics.storage.kept_table import TransactionalTable, partition_by_date
from fleetmetrics.storage.loads import load_ranges, write_concurrently
from fleetmetrics.storage.scratch import scratch_folder


def split_push_log(
    spark: SparkSession, input_dir: str, num_loads: int
) -> dict[str, DataFrame]:
    """Split the push log into loads by arrival order, with names that are stable on restart."""
    version = fingerprint(spark, input_dir, "push_log")
    push_log = read_table(spark, input_dir, "push_log")
    ranges = enumerate(load_ranges(push_log, F.col("push_id"), num_loads), start=1)
    return {
        f"{version}-{index}-of-{num_loads}": push_log.filter(in_range)
        for index, in_range in ranges
    }


def quarantine_rejected_pushes(
    pushes: DataFrame, output_dir: str, load_name: str
) -> None:
    """Merge pushes that no gateway accepted into the ``set_aside`` table, with a ``reason``."""
    quarantine = TransactionalTable(
        pushes.sparkSession, f"{output_dir}/set_aside", partition_by_date("ts")
    )
    reason_sql = "CASE WHEN NOT url_ok THEN 'bad_address' WHEN http_status IS NULL THEN 'no_answer'"
    rejected = with_targets(pushes).filter("NOT accepted")
    with_reason = rejected.selectExpr(
        *pushes.columns, f"{reason_sql} ELSE 'refused' END AS reason"
    )
    quarantine.merge(
        with_reason, distinct_pushes, quarantine.partitions_of(pushes), load_name
    )


def merge_pushes(pushes: DataFrame, output_dir: str, load_name: str) -> DataFrame:
    """Merge one load of pushes into the ``held`` table and return the updated state.

    Rejected pushes are quarantined in ``set_aside``. Loads may overlap or arrive out of order.
    Samples are partitioned by push date, so long-inactive groups are not rewritten.
    """
    state = TransactionalTable(
        pushes.sparkSession, f"{output_dir}/held", partition_by_date("ts")
    )
    # If a push is loaded twice, load_no picks the later copy so its lines are not duplicated.
    samples = accepted_samples(pushes).withColumn("load_no", F.lit(len(state.loads)))

    def merge_samples() -> None:
        affected_partitions = state.partitions_holding(
            with_targets(pushes).filter("accepted").select(*GROUPING_KEY)
        )
        sort_columns = ("ts", "push_id", "load_no")
        state.merge(
            samples,
            lambda df: latest_state(df, sort_columns),
            affected_partitions,
            load_name,
        )

    write_concurrently(
        pushes.sparkSession,
        merge_samples,
        lambda: quarantine_rejected_pushes(pushes, output_dir, load_name),
    )
    return state.read().drop("load_no")


def gateway_merge_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, loads: int = 3
) -> DataFrame:
    """Merge the full push log in arrival order. A restart skips loads that are already merged."""
    output_dir = output_dir or scratch_folder(spark, "gateway-merge")
    for load_name, pushes in split_push_log(spark, input_dir, loads).items():
        state = merge_pushes(pushes, output_dir, load_name)
    return state
